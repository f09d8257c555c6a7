-- uses: accepted
SELECT id, unnest(range(1, duration + 1))::INT AS segment, payer, tag
FROM accepted
WHERE type = 7
