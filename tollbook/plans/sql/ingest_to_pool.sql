-- uses: staged_lookback
SELECT * FROM staged_lookback ANTI JOIN cdr_pool USING (id)
