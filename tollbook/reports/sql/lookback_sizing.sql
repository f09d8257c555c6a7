-- uses: billable
SELECT
    handlerid, count(*) AS records, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay >= 6 * 3600) AS late_6h,
    count(*) FILTER (delay >= 12 * 3600) AS late_12h,
    count(*) FILTER (delay >= 24 * 3600) AS late_24h,
    count(*) FILTER (delay >= 48 * 3600) AS late_48h,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS delay_p50,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS delay_p99,
    max(delay) AS delay_max
FROM (SELECT handlerid, date_diff('second', starttime, loaded_at) AS delay FROM billable)
WHERE delay IS NOT NULL
GROUP BY handlerid
