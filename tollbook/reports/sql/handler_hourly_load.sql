-- uses: records
WITH calls AS (
    SELECT handlerid, starttime, starttime + to_seconds(duration) AS endtime
    FROM records
    WHERE type = 1 AND handlerid IS NOT NULL AND starttime IS NOT NULL AND duration > 0
), parts AS (
    SELECT
        handlerid, hour_start, greatest(starttime, hour_start) AS since,
        least(endtime, hour_start + INTERVAL 1 HOUR) AS until
    FROM (
        SELECT
            *, unnest(range(date_trunc('hour', starttime), endtime, INTERVAL 1 HOUR)) AS hour_start
        FROM calls
    )
), peaks AS (
    SELECT handlerid, hour_start, max(level)::BIGINT AS peak_calls
    FROM (
        SELECT *, sum(change) OVER (PARTITION BY handlerid, hour_start ORDER BY moment) AS level
        FROM (SELECT *, unnest([since, until]) AS moment, unnest([1, -1]) AS change FROM parts)
    )
    GROUP BY handlerid, hour_start
)
SELECT
    handlerid, hour_start, count(*) AS calls,
    sum(date_diff('second', since, until))::BIGINT AS busy_seconds,
    busy_seconds / 3600 AS erlangs, peak_calls,
    row_number() OVER (
        PARTITION BY handlerid, hour_start::DATE ORDER BY busy_seconds DESC, hour_start
    ) = 1 AS busy_hour
FROM parts
JOIN peaks USING (handlerid, hour_start)
GROUP BY handlerid, hour_start, peak_calls
