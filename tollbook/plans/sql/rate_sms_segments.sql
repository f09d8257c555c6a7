-- uses: quota_draws
SELECT
    id, segment, t.payer, t.tag AS group_id,
    t.draw_no <= t.opening AS within_total,
    g.draw_no <= g.opening AS within_group,
    CASE
        WHEN within_total OR t.tag = 'MTS' THEN if(within_group, g.on_limit, g.off_limit)
        ELSE t.off_limit
    END AS code
FROM quota_draws t
JOIN quota_draws g USING (id, segment)
WHERE t.turn = 1 AND g.turn = 2
