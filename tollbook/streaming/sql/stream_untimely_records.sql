-- uses: billable, timely_records
SELECT
    id, handlerid, starttime, loaded_at,
    CASE WHEN starttime IS NULL THEN 'no_time' WHEN starttime > loaded_at THEN 'future' ELSE 'too_late' END AS reason,
    date_diff('second', starttime, loaded_at) AS delay_seconds,
    id IN (SELECT id FROM billable EXCEPT SELECT id FROM cdr_pool) AS missed
FROM records ANTI JOIN timely_records USING (id)
