-- uses: checked_backlog
SELECT
    handlerid,
    CASE
        WHEN starttime > TIMESTAMP '2024-01-25 18:00:00' THEN 'under_24h'
        WHEN starttime > TIMESTAMP '2024-01-25 10:00:00' THEN '24h_to_32h'
        WHEN starttime > TIMESTAMP '2024-01-23 18:00:00' THEN '32h_to_72h'
        ELSE '72h_or_more'
    END AS age_band,
    count(*) AS records, count(reason) AS blocked,
    sum(if(reason IS NULL, if(type = 7, greatest(duration, 0), 1), 0))::BIGINT AS lines,
    min(starttime) AS oldest, min(id) AS min_id
FROM checked_backlog
GROUP BY handlerid, age_band
