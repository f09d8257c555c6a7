-- uses: quota_draws
SELECT payer AS un, quota AS group_id, level, opening, id, starttime, max(draw_no) AS used
FROM (SELECT *, unnest([80, 100]) AS level FROM quota_draws)
WHERE opening > 0 AND draw_no * 100 >= level * opening::BIGINT
GROUP BY payer, quota, level, opening, id, starttime
QUALIFY row_number() OVER (PARTITION BY payer, quota, level ORDER BY id) = 1
