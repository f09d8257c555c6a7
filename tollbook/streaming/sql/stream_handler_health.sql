-- uses: timely_records
SELECT
    handlerid, date_trunc('hour', starttime) AS hour_start,
    count(*) AS attempts, count(*) FILTER (result = 1280) AS completed,
    completed / attempts AS completion_rate,
    sum(if(result = 1280, greatest(duration - waitdur, 0), 0))::BIGINT AS talk_seconds,
    avg(waitdur) AS mean_wait
FROM timely_records
WHERE type = 1 AND handlerid IS NOT NULL
GROUP BY handlerid, hour_start
