-- uses: ingest_to_pool
SELECT id, starttime FROM ingest_to_pool
