-- uses: pool_rows, billable, lookback_records
SELECT *
FROM pool_rows
WHERE id IN (SELECT id FROM billable) AND id IN (SELECT id FROM lookback_records)
