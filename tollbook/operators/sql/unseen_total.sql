-- uses: ingest_to_pool
SELECT count(*) AS inserted FROM ingest_to_pool
