-- uses: quota_writeback
SELECT
    group_id, on_limit,
    CASE
        WHEN used = 0 THEN 'unused'
        WHEN used < opening / 2 THEN 'under_half'
        WHEN used < opening THEN 'over_half'
        ELSE 'spent'
    END AS band,
    count(*) AS quota_count, sum(opening)::BIGINT AS opening_sum,
    sum(opening - balance)::BIGINT AS drawn, sum(used - opening + balance)::BIGINT AS overrun,
    sum(opening - balance) / sum(opening) AS utilisation
FROM quota_writeback
WHERE opening > 0
GROUP BY group_id, on_limit, band
