SELECT * FROM cdr_pool WHERE exp = 0
