-- uses: rate_sms_segments
SELECT
    id, sid, un, an,
    if(type <> 7 AND bn LIKE '8%' AND length(split_part(bn, ':::', 1)) >= 11, bn[2:], bn) AS bn,
    dir, type, strftime(starttime, '%Y%m%d%H%M%S') AS starttime,
    if(type = 7, 0, duration) AS duration,
    ivrdur, recdur, subtype, handlerid,
    if(type = 7, code, tag) AS tag,
    region, src_ip, src_port, dst_ip, dst_port,
    coalesce(s.segment, 1) AS segment
FROM accepted
LEFT JOIN rate_sms_segments s USING (id)
WHERE type <> 7 OR s.segment IS NOT NULL
