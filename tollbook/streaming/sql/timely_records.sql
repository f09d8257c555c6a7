-- uses: dialled_records
SELECT *
FROM dialled_records
WHERE starttime > loaded_at - INTERVAL 24 HOUR AND starttime <= loaded_at
