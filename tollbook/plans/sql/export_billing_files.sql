-- uses: rendered_lines, backlog_manifest
SELECT
    file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY id, segment) AS line_no,
    -- The class lists the characters of Windows-1251.
    regexp_replace(
        line,
        '[^\x00-\x7FЂЃ‚ѓ„…†‡€‰Љ‹ЊЌЋЏђ‘’“”•–—™љ›њќћџ\xA0ЎўЈ¤Ґ¦§Ё©Є«¬\xAD®Ї°±Ііґµ¶·ё№є»јЅѕїА-я]',
        '?',
        'g'
    ) AS line
FROM rendered_lines
JOIN record_batches USING (id)
JOIN backlog_manifest USING (batch_no)
