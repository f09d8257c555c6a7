SELECT
    (3 - grouping(region) - grouping(type) - grouping(start_day))::INT AS level,
    region, type, start_day,
    count(*) AS records, count(*) FILTER (exp = 0) AS pending, count(DISTINCT un) AS accounts,
    coalesce(sum(if(type = 7, greatest(duration, 0), 0)), 0)::BIGINT AS segments,
    coalesce(sum(if(type = 7, 0, greatest(duration, 0))), 0)::BIGINT AS talk_seconds
FROM (SELECT *, starttime::DATE AS start_day FROM cdr_pool)
GROUP BY ROLLUP (region, type, start_day)
