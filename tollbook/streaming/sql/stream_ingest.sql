-- uses: pool_rows, billable, timely_records
SELECT *
FROM pool_rows ANTI JOIN cdr_pool USING (id)
WHERE id IN (SELECT id FROM billable) AND id IN (SELECT id FROM timely_records)
