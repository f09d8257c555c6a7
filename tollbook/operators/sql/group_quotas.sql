-- uses: quota_draws
SELECT id, payer AS un, tag AS group_id, opening AS balance, on_limit, off_limit
FROM quota_draws
WHERE segment = 1 AND turn = 2
