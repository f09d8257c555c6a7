-- uses: records
SELECT
    sid, count(*) AS legs, count(DISTINCT nullif(un, '')) AS phones,
    first(an ORDER BY starttime, id) AS caller, last(bn ORDER BY starttime, id) AS final_number,
    min(starttime) AS started,
    max(starttime + to_seconds(if(type = 7, 0, greatest(duration, 0)))) AS ended,
    string_agg(coalesce(handlerid::VARCHAR, '?'), '>' ORDER BY starttime, id) AS route,
    bool_and(result IS NOT DISTINCT FROM 1280) AS completed
FROM records
WHERE sid <> '' AND starttime IS NOT NULL
GROUP BY sid
HAVING count(*) >= 2
