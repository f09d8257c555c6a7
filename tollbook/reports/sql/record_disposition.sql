-- uses: records, good_lines
SELECT
    r.loaded_at::DATE AS load_day, r.handlerid,
    CASE
        WHEN p.exp = 0 THEN 'pending'
        WHEN p.id IS NOT NULL OR l.id IS NOT NULL THEN 'exported'
        WHEN h.id IS NULL THEN 'unknown_handler'
        WHEN h.export_flag IS DISTINCT FROM 1 THEN 'handler_off'
        WHEN r.handlerid <> 8 AND r.result IS DISTINCT FROM 1280 THEN 'not_billable'
        WHEN r.starttime IS NULL THEN 'no_time'
        WHEN r.starttime > TIMESTAMP '2024-01-26 18:00:00' THEN 'future'
        WHEN r.starttime > TIMESTAMP '2024-01-25 18:00:00' THEN 'due'
        WHEN r.type = 7 AND r.duration <= r.waitdur THEN 'empty_sms'
        ELSE 'lost'
    END AS fate,
    count(*) AS records, min(r.id) AS min_id
FROM records r
LEFT JOIN resourcehandlers h ON h.id = r.handlerid
LEFT JOIN cdr_pool p ON p.id = r.id
LEFT JOIN (SELECT DISTINCT id FROM good_lines) l ON l.id = r.id
GROUP BY load_day, r.handlerid, fate
