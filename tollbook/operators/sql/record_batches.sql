-- uses: accepted
SELECT id, (place - 1) // 50000 AS batch_no
FROM accepted
