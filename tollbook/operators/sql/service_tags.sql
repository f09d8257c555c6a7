-- uses: pool_rows
SELECT id, tag FROM pool_rows
