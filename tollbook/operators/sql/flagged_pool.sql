-- uses: accepted
SELECT * REPLACE (if(id IN (SELECT id FROM accepted), 1, exp) AS exp) FROM cdr_pool
