-- uses: planned_records
SELECT
    coalesce(zone_name, 'unknown') AS zone_name, handlerid, starttime::DATE AS start_day,
    count(*) AS calls, sum(greatest(duration - waitdur, 0))::BIGINT AS talk_seconds,
    sum((greatest(duration - waitdur, 0) + 59) // 60)::BIGINT AS started_minutes
FROM planned_records
WHERE type = 1 AND dir = 1 AND result = 1280 AND starttime IS NOT NULL
GROUP BY 1, 2, 3
