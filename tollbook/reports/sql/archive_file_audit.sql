-- uses: archive_load
SELECT
    *,
    CASE
        WHEN named_records IS NULL THEN 'bad_name'
        WHEN ids > named_records OR min_id < named_min_id THEN 'mismatch'
        WHEN disorders > 0 THEN 'unordered'
        WHEN bad_lines > 0 THEN 'bad_lines'
        ELSE 'ok'
    END AS status
FROM (
    SELECT
        file_name,
        try_cast(regexp_extract(file_name, '^cdr_([0-9]{1,18})_[0-9]{1,18}\.txt$', 1) AS BIGINT)
            AS named_min_id,
        try_cast(regexp_extract(file_name, '^cdr_[0-9]{1,18}_([0-9]{1,18})\.txt$', 1) AS BIGINT)
            AS named_records,
        count(*) AS lines, count(problem) AS bad_lines, count(DISTINCT id) AS ids,
        min(id) AS min_id, count(*) FILTER (id < previous) AS disorders
    FROM (
        SELECT *, lag(id) OVER (PARTITION BY file_name, problem ORDER BY line_no) AS previous
        FROM archive_load
    )
    GROUP BY file_name
)
