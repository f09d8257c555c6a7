SELECT id, strftime(starttime, '%Y%m%d%H%M%S') AS starttime FROM cdr_pool
