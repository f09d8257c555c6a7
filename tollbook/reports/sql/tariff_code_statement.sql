-- uses: rate_sms_segments
SELECT
    un, code, count(*) AS segments, count(DISTINCT id) AS records, count(DISTINCT payer) AS payers,
    min(starttime) AS first_start, max(starttime) AS last_start
FROM rate_sms_segments
JOIN cdr_pool USING (id)
GROUP BY un, code
