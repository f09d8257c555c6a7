-- uses: ingest_slice_counts
SELECT slice_no, slice_start, slice_end, inserted FROM ingest_slice_counts
