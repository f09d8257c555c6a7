-- uses: rate_sms_segments
WITH balances AS (
    SELECT *, if(opening > 0, greatest(opening - draw_no, 0), opening)::INT AS balance
    FROM quota_draws
)
SELECT
    id, segment, s.payer, s.code,
    if(s.group_id = 'TOTAL', g.balance, t.balance) AS total_left, g.balance AS group_left
FROM rate_sms_segments s
JOIN balances t USING (id, segment)
JOIN balances g USING (id, segment)
WHERE t.turn = 1 AND g.turn = 2
