-- uses: quota_draws
SELECT
    q.un, q.group_id, q.on_limit, q.off_limit, q.balance AS opening,
    count(d.id) AS used,
    if(q.balance > 0, greatest(q.balance - count(d.id), 0), q.balance)::INT AS balance
FROM (SELECT DISTINCT * FROM quotas) q
LEFT JOIN quota_draws d ON d.payer = q.un AND d.quota = q.group_id
GROUP BY q.un, q.group_id, q.on_limit, q.off_limit, q.balance
