-- uses: first_lines
SELECT
    f.id, f.un, f.file_name AS first_file, count(DISTINCT l.file_name) + 1 AS files,
    count(*) AS extra_lines, sum(greatest(l.duration, 0))::BIGINT AS extra_seconds
FROM first_lines f
JOIN good_lines l ON l.id = f.id AND l.file_name <> f.file_name
GROUP BY f.id, f.un, f.file_name
