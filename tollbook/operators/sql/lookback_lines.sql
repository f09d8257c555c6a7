-- uses: staged_lookback as cdr_pool, billing_lines
SELECT * FROM billing_lines
