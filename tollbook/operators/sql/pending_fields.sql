SELECT * EXCLUDE (exp) REPLACE (strftime(starttime, '%Y%m%d%H%M%S') AS starttime)
FROM cdr_pool
WHERE exp = 0
