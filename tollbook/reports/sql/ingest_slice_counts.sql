-- uses: record_slices, ingest_to_pool
SELECT
    slice_no::INT AS slice_no,
    TIMESTAMP '2024-01-26 17:00:00' - to_hours(slice_no) AS slice_start,
    TIMESTAMP '2024-01-26 18:00:00' - to_hours(slice_no) AS slice_end,
    count(s.id) AS scanned, count(b.id) AS billable, count(i.id) AS inserted,
    (SELECT count(*) FROM ingest_to_pool) AS inserted_total
FROM range(24) slices(slice_no)
LEFT JOIN record_slices s USING (slice_no)
LEFT JOIN billable b ON b.id = s.id
LEFT JOIN ingest_to_pool i ON i.id = s.id
GROUP BY slices.slice_no
