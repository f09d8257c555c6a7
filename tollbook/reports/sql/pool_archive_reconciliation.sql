-- uses: good_lines
SELECT
    id, expected_lines, found_lines,
    CASE
        WHEN exp <> 1 THEN 'unmarked'
        WHEN found_lines = 0 THEN 'missing'
        WHEN found_lines < expected_lines THEN 'short'
        ELSE 'excess'
    END AS status
FROM (
    SELECT
        id, exp,
        if(exp = 1, if(type = 7, greatest(duration, 0), 1), 0) AS expected_lines,
        (SELECT count(*) FROM good_lines l WHERE l.id = p.id) AS found_lines
    FROM cdr_pool p
)
WHERE expected_lines <> found_lines
