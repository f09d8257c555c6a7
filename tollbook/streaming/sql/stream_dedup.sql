SELECT DISTINCT * FROM cdr
