-- uses: stream_rating
SELECT id, segment, within_group, group_left::BIGINT AS group_left
FROM rate_sms_segments
JOIN stream_rating USING (id, segment)
