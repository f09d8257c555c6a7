SELECT
    region,
    row_number() OVER (PARTITION BY region ORDER BY sum(duration) DESC, un)::INT AS place,
    un, count(*) AS calls, sum(duration)::BIGINT AS talk_seconds,
    sum(duration) / sum(sum(duration)) OVER (PARTITION BY region) AS share
FROM cdr_pool
WHERE type = 1 AND un IS NOT NULL AND duration > 0
GROUP BY region, un
QUALIFY place <= 10
