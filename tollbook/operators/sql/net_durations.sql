-- uses: pool_rows
SELECT id, duration FROM pool_rows
