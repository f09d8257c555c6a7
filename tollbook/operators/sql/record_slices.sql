-- uses: lookback_records
SELECT id, starttime, date_sub('hour', starttime, TIMESTAMP '2024-01-26 18:00:00')::INT AS slice_no
FROM lookback_records
