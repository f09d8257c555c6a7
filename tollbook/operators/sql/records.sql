-- Each raw call record once.
SELECT DISTINCT * FROM cdr
