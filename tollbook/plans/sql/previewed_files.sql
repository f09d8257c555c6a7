-- uses: export_billing_files
SELECT * FROM export_billing_files
