-- uses: records
WITH calls AS (
    SELECT id, un, regexp_extract(log, 'SRC\|([^,]+),([0-9]+)', 1) AS src_ip, starttime, duration
    FROM records
    WHERE type = 1 AND dir = 1 AND result = 1280 AND un <> '' AND duration > 0 AND src_ip <> ''
)
SELECT c.id, c.un, c.src_ip, c.starttime, count(*) AS rivals
FROM calls c
JOIN calls r
    ON r.un = c.un AND r.src_ip <> c.src_ip
    AND r.starttime <= c.starttime AND c.starttime < r.starttime + to_seconds(r.duration)
GROUP BY c.id, c.un, c.src_ip, c.starttime
