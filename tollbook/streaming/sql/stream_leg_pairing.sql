-- uses: timely_records
SELECT
    o.id AS out_id, i.id AS in_id, sid,
    date_diff('second', o.starttime, i.starttime) AS setup_seconds,
    i.duration - o.duration AS duration_gap
FROM timely_records o
JOIN timely_records i USING (sid)
WHERE sid <> '' AND o.type = 1 AND i.type = 1 AND o.dir = 1 AND i.dir = 0
    AND setup_seconds BETWEEN 0 AND 5
