-- uses: records
SELECT *
FROM records
WHERE starttime > TIMESTAMP '2024-01-25 18:00:00' AND starttime <= TIMESTAMP '2024-01-26 18:00:00'
