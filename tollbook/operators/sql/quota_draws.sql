-- uses: message_segments, usable_quotas
-- Both draws of every segment, numbered per quota in id order and in time order.
SELECT
    d.*,
    coalesce(q.balance, 0) AS opening, q.on_limit, q.off_limit,
    row_number() OVER (PARTITION BY payer, quota ORDER BY id, segment, turn) AS draw_no,
    row_number() OVER (PARTITION BY payer, quota ORDER BY starttime, id, segment, turn) AS timed_no
FROM (
    SELECT s.*, a.starttime, unnest([1, 2]) AS turn, unnest(['TOTAL', nullif(s.tag, '')]) AS quota
    FROM message_segments s
    JOIN accepted a USING (id)
) d
LEFT JOIN usable_quotas q ON q.un = d.payer AND q.group_id = d.quota
