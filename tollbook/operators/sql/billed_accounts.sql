-- uses: pool_rows
SELECT id, un FROM pool_rows
