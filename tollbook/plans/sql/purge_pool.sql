SELECT * FROM cdr_pool WHERE exp <> 1 OR starttime >= TIMESTAMP '2024-01-25 10:00:00'
