SELECT DISTINCT * REPLACE (
    nullif(sid, '') AS sid, nullif(un, '') AS un, nullif(an, '') AS an, nullif(bn, '') AS bn,
    nullif(tag2, '') AS tag2, nullif(log, '') AS log
)
FROM cdr
