-- uses: timely_records
SELECT un, window_start, count(*) AS messages, count(DISTINCT dialled) AS recipients
FROM (
    SELECT
        un, dialled,
        time_bucket(INTERVAL 5 MINUTE, starttime) - to_minutes(unnest([0, 5])) AS window_start
    FROM timely_records
    WHERE type = 7 AND dir = 1 AND un <> '' AND bn <> ''
)
GROUP BY un, window_start
HAVING messages >= 10 AND recipients >= 5
