-- uses: unusable_quotas
SELECT DISTINCT *
FROM quotas ANTI JOIN unusable_quotas USING (un, group_id)
WHERE un IS NOT NULL AND group_id IS NOT NULL
