-- uses: archive_load
SELECT l.* EXCLUDE (problem), a.written_at
FROM archive_load l
JOIN (SELECT DISTINCT * FROM billing_archive) a USING (file_name, line_no)
WHERE problem IS NULL
