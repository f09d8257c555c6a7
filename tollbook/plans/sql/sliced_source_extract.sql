-- uses: record_slices, cleaned_records
SELECT s.slice_no, r.* FROM cleaned_records r JOIN record_slices s USING (id)
