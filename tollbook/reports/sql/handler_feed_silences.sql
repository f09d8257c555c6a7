-- uses: records
WITH arrivals AS (
    SELECT handlerid, loaded_at
    FROM cdr
    WHERE loaded_at BETWEEN TIMESTAMP '2024-01-22 00:00:00' AND TIMESTAMP '2024-01-26 18:00:00'
    UNION
    SELECT id, unnest([TIMESTAMP '2024-01-22 00:00:00', TIMESTAMP '2024-01-26 18:00:00'])
    FROM resourcehandlers
), pauses AS (
    SELECT
        handlerid,
        lag(loaded_at) OVER (PARTITION BY handlerid ORDER BY loaded_at) AS silent_from,
        loaded_at AS silent_until
    FROM arrivals
    WHERE handlerid IN (SELECT id FROM resourcehandlers WHERE export_flag = 1)
)
SELECT
    *,
    date_diff('second', silent_from, silent_until) AS silent_seconds,
    (
        SELECT count(*) FROM records r
        WHERE r.handlerid = p.handlerid AND silent_from < r.starttime AND r.starttime < silent_until
    ) AS delayed_records
FROM pauses p
WHERE silent_seconds > 3600
