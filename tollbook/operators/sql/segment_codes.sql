-- uses: rate_sms_segments
SELECT id, segment, code FROM rate_sms_segments
