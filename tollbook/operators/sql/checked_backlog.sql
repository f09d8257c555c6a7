-- uses: unusable_quotas
-- The pending pool rows with their payer and the reason for rejecting them, if any.
SELECT
    p.*,
    CASE
        WHEN type IS NULL THEN 'null_type'
        WHEN bn IS NULL THEN 'null_bn'
        WHEN type = 7 AND duration IS NULL THEN 'null_duration'
        WHEN type = 7 AND duration > 2147483647 THEN 'too_many_segments'
        WHEN regexp_matches(
            concat(sid, p.un, an, bn, tag, region, src_ip, src_port, dst_ip, dst_port), '[\r\n]'
        ) THEN 'line_break'
        WHEN type = 7 AND EXISTS (
            SELECT 1 FROM unusable_quotas q
            WHERE q.un = p.payer AND q.group_id IN ('TOTAL', nullif(p.tag, ''))
        ) THEN 'bad_quota'
    END AS reason
FROM (
    SELECT *, nullif(if(contains(bn, ':::'), string_split(bn, ':')[-1], un), '') AS payer
    FROM cdr_pool
    WHERE exp = 0
) p
