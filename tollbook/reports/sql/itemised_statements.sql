-- uses: first_lines
SELECT
    un, statement_month, row_number() OVER so_far AS item_no, id, starttime, type, dir, an, bn, seconds, segments,
    (sum(seconds) OVER so_far)::BIGINT AS seconds_so_far,
    (sum(segments) OVER so_far)::BIGINT AS segments_so_far
FROM (
    SELECT
        *,
        date_trunc('month', starttime)::DATE AS statement_month,
        if(type = 7, 0, greatest(duration, 0)) AS seconds,
        if(type = 7, (SELECT count(*) FROM good_lines g WHERE g.id = f.id AND g.file_name = f.file_name), 0) AS segments
    FROM first_lines f
)
WINDOW so_far AS (PARTITION BY un, statement_month ORDER BY starttime, id)
