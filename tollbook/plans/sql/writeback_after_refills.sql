-- uses: usable_quotas, quota_writeback, apply_quota_grants
SELECT
    *,
    CASE WHEN theirs = base THEN 'ours' WHEN ours = base THEN 'theirs' ELSE 'both' END AS changed_by,
    if(theirs > 0, greatest(theirs - (base - ours), 0), theirs) AS balance
FROM (
    SELECT un, group_id, b.balance::BIGINT AS base, o.balance::BIGINT AS ours, t.balance AS theirs
    FROM usable_quotas b
    JOIN quota_writeback o USING (un, group_id)
    JOIN apply_quota_grants t USING (un, group_id)
)
WHERE ours <> base OR theirs <> base
