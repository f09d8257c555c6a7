-- uses: unusable_quotas
SELECT DISTINCT *
FROM quota_grants ANTI JOIN unusable_quotas USING (un, group_id)
WHERE amount >= 0 AND grant_kind IN ('add', 'set')
    AND un IS NOT NULL AND group_id IS NOT NULL AND granted_at IS NOT NULL
    AND on_limit IS NOT NULL AND off_limit IS NOT NULL
