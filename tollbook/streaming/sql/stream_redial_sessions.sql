-- uses: timely_records
SELECT
    un, dialled, min(starttime) AS first_start, max(starttime) AS last_start,
    count(*) AS attempts, count(*) FILTER (result = 1280) AS completed
FROM (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY un, dialled ORDER BY starttime) AS run
    FROM (
        SELECT
            *,
            starttime - lag(starttime) OVER (PARTITION BY un, dialled ORDER BY starttime)
                > INTERVAL 300 SECOND AS breaks
        FROM timely_records
        WHERE type = 1 AND dir = 1 AND un <> '' AND bn <> ''
    )
)
GROUP BY un, dialled, run
HAVING attempts >= 3
