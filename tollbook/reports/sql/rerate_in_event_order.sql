-- uses: rate_sms_segments
SELECT
    id, segment, a.un, b.payer, b.code AS billed_code,
    CASE
        WHEN t.timed_no <= t.opening OR t.tag = 'MTS'
            THEN if(g.timed_no <= g.opening, g.on_limit, g.off_limit)
        ELSE t.off_limit
    END AS fair_code
FROM rate_sms_segments b
JOIN accepted a USING (id)
JOIN quota_draws t USING (id, segment)
JOIN quota_draws g USING (id, segment)
WHERE t.turn = 1 AND g.turn = 2 AND billed_code IS DISTINCT FROM fair_code
