-- uses: quota_draws
SELECT payer AS un, quota AS group_id, count(*) AS used
FROM quota_draws
WHERE payer IS NOT NULL AND quota IS NOT NULL
GROUP BY payer, quota
