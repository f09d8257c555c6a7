-- uses: billing_lines
SELECT id, segment, type, bn, duration, tag FROM billing_lines
