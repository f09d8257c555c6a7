-- uses: stream_rating
SELECT id, segment, within_total, total_left::BIGINT AS total_left
FROM rate_sms_segments
JOIN stream_rating USING (id, segment)
