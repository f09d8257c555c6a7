-- uses: dialled_records
SELECT
    m.id, m.un, m.an AS caller, b.id AS return_id,
    date_diff('second', m.starttime, b.starttime) AS return_seconds
FROM records m
LEFT JOIN (SELECT * FROM dialled_records WHERE type = 1 AND dir = 1) b
    ON b.un = m.un AND b.dialled = m.an
    AND b.starttime > m.starttime AND b.starttime <= m.starttime + INTERVAL 1 HOUR
WHERE m.type = 1 AND m.dir = 0 AND m.un <> '' AND m.an <> '' AND m.result <> 1280
    AND m.starttime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY b.starttime, b.id) = 1
