WITH subscriber_keys AS (
    SELECT
        phone, count(*) AS row_count,
        coalesce(phone, '') = '' AS blank_key,
        count(DISTINCT (un, contract)) < count(*) AS repeated,
        count(DISTINCT (un, contract)) > 1 AS conflicting,
        bool_or(coalesce(un, '') = '') AS no_account,
        bool_or(contract IS NULL OR length(contract) < 2) AS no_region
    FROM un_data
    GROUP BY phone
), quota_keys AS (
    SELECT
        un AS phone, group_id, count(*) AS row_count,
        coalesce(un, '') = '' OR coalesce(group_id, '') = '' AS blank_key,
        count(DISTINCT (balance, on_limit, off_limit)) < count(*) AS repeated,
        count(DISTINCT (balance, on_limit, off_limit)) > 1 AS conflicting,
        bool_or(balance IS NULL OR on_limit IS NULL OR off_limit IS NULL) AS null_field,
        bool_or(balance < 0) AS negative_balance,
        un IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM quotas t WHERE t.un = q.un AND t.group_id = 'TOTAL'
        ) AS no_total
    FROM quotas q
    GROUP BY un, group_id
)
SELECT table_name, phone, group_id, finding, row_count
FROM (
    UNPIVOT (
        SELECT 'un_data' AS table_name, * FROM subscriber_keys
        UNION ALL BY NAME
        SELECT 'quotas' AS table_name, * FROM quota_keys
    ) ON COLUMNS(* EXCLUDE (table_name, phone, group_id, row_count)) INTO NAME finding VALUE holds
)
WHERE holds
