-- uses: records
SELECT
    *,
    (SELECT count(*) FROM cdr_pool WHERE id BETWEEN first_missing AND last_missing) AS in_pool
FROM (
    SELECT
        lag(id) OVER by_id + 1 AS first_missing, id - 1 AS last_missing,
        id - lag(id) OVER by_id - 1 AS missing,
        lag(loaded_at) OVER by_id AS loaded_before, loaded_at AS loaded_after
    FROM records
    WINDOW by_id AS (ORDER BY id)
)
WHERE missing > 0
