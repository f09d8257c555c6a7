-- uses: records
SELECT
    r.id, r.un, min(t.id) AS original_id,
    date_diff('second', arg_min(t.starttime, t.id), r.starttime) AS offset_seconds
FROM records r
JOIN records t
    ON t.id < r.id AND t.un = r.un AND t.bn = r.bn
    AND t.dir IS NOT DISTINCT FROM r.dir
    AND t.type IS NOT DISTINCT FROM r.type
    AND t.duration IS NOT DISTINCT FROM r.duration
    AND abs(date_diff('second', t.starttime, r.starttime)) <= 2
WHERE r.un <> '' AND r.bn <> ''
GROUP BY r.id, r.un, r.starttime
