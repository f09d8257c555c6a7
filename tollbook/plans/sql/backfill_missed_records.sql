-- uses: pool_rows, billable, good_lines
SELECT *
FROM pool_rows
WHERE starttime BETWEEN TIMESTAMP '2024-01-22 00:00:00' AND TIMESTAMP '2024-01-25 18:00:00'
    AND (type = 7 AND duration <= 0) IS NOT TRUE
    AND id IN (SELECT id FROM billable)
    AND id NOT IN (SELECT id FROM cdr_pool UNION SELECT id FROM good_lines)
