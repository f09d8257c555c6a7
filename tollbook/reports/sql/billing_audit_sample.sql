-- uses: good_lines
SELECT
    *,
    row_number() OVER (PARTITION BY handlerid, type ORDER BY sha256('audit:' || id))::INT AS place,
    count(*) OVER (PARTITION BY handlerid, type) AS stratum_records
FROM (SELECT DISTINCT handlerid, type, id FROM good_lines)
QUALIFY place <= 25
