SELECT DISTINCT id, handlerid, result FROM cdr WHERE handlerid = 8 OR (handlerid != 8 AND result = 1280)
