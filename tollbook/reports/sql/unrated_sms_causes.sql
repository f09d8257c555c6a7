-- uses: rate_sms_segments
SELECT
    payer, group_id,
    CASE
        WHEN payer IS NULL THEN 'no_payer'
        WHEN NOT within_total AND group_id IS DISTINCT FROM 'MTS' THEN 'no_total_quota'
        WHEN coalesce(group_id, '') = '' THEN 'no_group'
        ELSE 'no_group_quota'
    END AS cause,
    count(*) AS segments, count(DISTINCT id) AS records, min(id) AS first_id
FROM rate_sms_segments
WHERE code IS NULL
GROUP BY payer, group_id, cause
