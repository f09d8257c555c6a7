SELECT id, if(bn LIKE '8%' AND length(split_part(bn, ':::', 1)) >= 11, bn[2:], bn) AS bn
FROM cdr_pool
WHERE exp = 0 AND type <> 7
