SELECT DISTINCT r.id, r.handlerid
FROM cdr r
JOIN resourcehandlers h ON h.id = r.handlerid
WHERE h.export_flag = 1
