-- uses: record_batches
SELECT
    batch_no, min(id) AS min_id, max(id) AS max_id, count(*) AS records,
    sum(lines)::BIGINT AS lines, 'cdr_' || min(id) || '_' || count(*) || '.txt' AS file_name
FROM record_batches
JOIN accepted USING (id)
GROUP BY batch_no
