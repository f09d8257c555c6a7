-- uses: ingest_to_pool
SELECT * FROM cdr_pool UNION ALL SELECT * FROM ingest_to_pool
