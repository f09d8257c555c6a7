-- uses: accepted
SELECT
    max_rec, (place - 1) // max_rec AS batch_no, min(id) AS min_id, max(id) AS max_id,
    count(*) AS records, sum(lines)::BIGINT AS lines,
    'cdr_' || min(id) || '_' || count(*) || '.txt' AS file_name
FROM (SELECT *, unnest([500, 5000, 50000]) AS max_rec FROM accepted)
GROUP BY max_rec, batch_no
