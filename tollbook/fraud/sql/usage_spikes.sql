-- uses: records
WITH days AS (
    SELECT un, starttime::DATE AS usage_day, count(*) AS records
    FROM records
    WHERE dir = 1 AND un <> '' AND starttime <= loaded_at
    GROUP BY un, usage_day
)
SELECT
    d.un, d.usage_day, d.records, coalesce(sum(p.records), 0) / 3 AS baseline,
    d.records / nullif(baseline, 0) AS ratio
FROM days d
LEFT JOIN days p ON p.un = d.un AND d.usage_day - p.usage_day BETWEEN 1 AND 3
WHERE d.usage_day >= DATE '2024-01-25' AND d.records >= 10
GROUP BY d.un, d.usage_day, d.records
HAVING d.records > coalesce(sum(p.records), 0)
