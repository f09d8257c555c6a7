-- uses: merged_pool as cdr_pool, export_billing_files
SELECT * FROM export_billing_files WHERE EXISTS (SELECT 1 FROM ingest_to_pool)
