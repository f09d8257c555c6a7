-- uses: good_lines
SELECT *
FROM good_lines
QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at, file_name, line_no) = 1
