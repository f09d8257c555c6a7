-- uses: pool_rows
SELECT id, bn FROM pool_rows
