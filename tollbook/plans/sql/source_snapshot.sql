-- uses: cleaned_records
WITH stored_pool AS (
    SELECT DISTINCT nullif(COLUMNS(*)::VARCHAR, '') FROM cdr_pool
), filled AS (
    UNPIVOT (
        SELECT 'cdr' AS table_name, (SELECT count(*) FROM cdr) AS rows_read,
            count(*) AS rows_stored, count(COLUMNS(*))
        FROM cleaned_records
        UNION ALL BY NAME
        SELECT 'resourcehandlers' AS table_name, count(*) AS rows_read,
            count(*) AS rows_stored, count(COLUMNS(*))
        FROM resourcehandlers
        UNION ALL BY NAME
        SELECT 'un_data' AS table_name, (SELECT count(*) FROM un_data) AS rows_read,
            count(*) AS rows_stored, count(COLUMNS(*))
        FROM (SELECT DISTINCT nullif(COLUMNS(*), '') FROM un_data)
        UNION ALL BY NAME
        SELECT 'quotas' AS table_name, (SELECT count(*) FROM quotas) AS rows_read,
            count(*) AS rows_stored, count(COLUMNS(*))
        FROM (SELECT DISTINCT nullif(COLUMNS(*)::VARCHAR, '') FROM quotas)
        UNION ALL BY NAME
        SELECT 'cdr_pool' AS table_name, count(*) AS rows_read,
            count(*) AS rows_stored, count(COLUMNS(*))
        FROM stored_pool
    ) ON COLUMNS(* EXCLUDE (table_name, rows_read, rows_stored)) INTO NAME column_name VALUE present
)
SELECT table_name, column_name, rows_read, rows_stored, rows_stored - present AS null_count
FROM filled
