WITH split AS (
    SELECT DISTINCT file_name, line_no, string_split(line, ';') AS f FROM billing_archive
), judged AS (
    SELECT
        *,
        CASE
            WHEN len(f) <> 19 THEN 'field_count'
            WHEN f[1] = '' OR list_bool_or([
                text <> '' AND NOT regexp_full_match(text, '-?[0-9]+')
                OR text <> '' AND try_cast(text AS BIGINT) IS NULL
                FOR text IN [f[1], f[6], f[7], f[9], f[10], f[11], f[12], f[13]]
            ])
                OR f[6] <> '' AND try_cast(f[6] AS SMALLINT) IS NULL
                OR f[7] <> '' AND try_cast(f[7] AS SMALLINT) IS NULL
                OR f[12] <> '' AND try_cast(f[12] AS INT) IS NULL THEN 'bad_number'
            WHEN NOT regexp_full_match(f[8], '[0-9]{14}') OR f[8] < '1900'
                OR strftime(try_strptime(f[8], '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S')
                    IS DISTINCT FROM f[8] THEN 'bad_time'
        END AS problem
    FROM split
), fields AS (
    SELECT * REPLACE (CASE WHEN problem IS NULL THEN [nullif(text, '') FOR text IN f] END AS f)
    FROM judged
)
SELECT
    file_name, line_no, problem,
    f[1]::BIGINT AS id, f[2] AS sid, f[3] AS un, f[4] AS an, f[5] AS bn,
    f[6]::SMALLINT AS dir, f[7]::SMALLINT AS type, strptime(f[8], '%Y%m%d%H%M%S') AS starttime,
    f[9]::BIGINT AS duration, f[10]::BIGINT AS ivrdur, f[11]::BIGINT AS recdur,
    f[12]::INT AS subtype, f[13]::BIGINT AS handlerid, f[14] AS tag, f[15] AS region,
    f[16] AS src_ip, f[17] AS src_port, f[18] AS dst_ip, f[19] AS dst_port
FROM fields
