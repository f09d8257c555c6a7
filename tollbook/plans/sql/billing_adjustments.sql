-- uses: good_lines, pool_rows
WITH billed AS (
    SELECT
        id, un,
        sum(if(type = 7, 0, greatest(duration, 0)))::BIGINT AS seconds,
        count(*) FILTER (type = 7) AS segments
    FROM good_lines SEMI JOIN cdr USING (id)
    GROUP BY id, un
), owed AS (
    SELECT
        id, un,
        if(type = 7, 0, greatest(duration, 0)) AS seconds,
        if(type = 7, greatest(duration, 0), 0) AS segments
    FROM pool_rows SEMI JOIN billed USING (id)
), compared AS (
    SELECT
        coalesce(b.id, o.id) AS id, coalesce(b.un, o.un) AS un,
        coalesce(b.seconds, 0) AS billed_seconds, coalesce(b.segments, 0) AS billed_segments,
        coalesce(o.seconds, 0) - billed_seconds AS seconds,
        coalesce(o.segments, 0) - billed_segments AS segments
    FROM billed b
    FULL JOIN owed o ON b.id = o.id AND b.un IS NOT DISTINCT FROM o.un
)
SELECT * FROM compared WHERE seconds <> 0 OR segments <> 0
