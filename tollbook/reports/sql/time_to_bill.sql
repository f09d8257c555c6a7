-- uses: first_lines
SELECT
    handlerid, written_at::DATE AS billed_day, count(*) AS records,
    count(*) FILTER (delay <= 3600) AS within_hour,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS delay_p50,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS delay_p95,
    max(delay) AS delay_max
FROM (SELECT *, date_diff('second', starttime, written_at) AS delay FROM first_lines)
GROUP BY handlerid, billed_day
