-- uses: record_accounts
-- Every raw record as it would be staged, billable or not.
SELECT
    r.id, r.sid, coalesce(a.account, r.un) AS un, r.an,
    CASE
        WHEN a.account IS NULL THEN r.bn
        WHEN a.account = r.un AND r.dir = 0 THEN a.account
        WHEN a.account = r.un THEN r.bn
        WHEN r.dir = 0 THEN a.account || ':::' || r.un
        ELSE coalesce(r.bn, '') || ':::' || r.un
    END AS bn,
    r.dir, r.type, r.starttime, r.duration - r.waitdur AS duration,
    r.ivrdur, r.recdur, r.subtype, r.handlerid,
    CASE WHEN r.type IN (6, 7) THEN r.tag2 END AS tag,
    nullif(a.contract[2:3], '') AS region,
    nullif(regexp_extract(r.log, 'SRC\|([^,]+),([0-9]+)', 1), '') AS src_ip,
    nullif(regexp_extract(r.log, 'SRC\|([^,]+),([0-9]+)', 2), '') AS src_port,
    nullif(regexp_extract(r.log, 'DST\|([^,]+),([0-9]+)', 1), '') AS dst_ip,
    nullif(regexp_extract(r.log, 'DST\|([^,]+),([0-9]+)', 2), '') AS dst_port,
    0 AS exp
FROM cleaned_records r
JOIN record_accounts a USING (id)
