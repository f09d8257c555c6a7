-- uses: backlog_manifest
SELECT id, if(file_name IS NULL, exp, 1) AS exp, file_name
FROM cdr_pool
LEFT JOIN (
    SELECT id, file_name
    FROM record_batches
    JOIN backlog_manifest USING (batch_no)
    WHERE batch_no = 0
) USING (id)
