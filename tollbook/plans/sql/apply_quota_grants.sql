-- uses: usable_quotas, valid_grants
WITH entries AS (
    SELECT
        *,
        count(*) FILTER (grant_kind = 'set') OVER (
            PARTITION BY un, group_id ORDER BY granted_at NULLS FIRST, grant_id
        ) AS resets,
        count(grant_id) OVER (PARTITION BY un, group_id) AS grants,
        bool_and(grant_id IS NOT NULL) OVER (PARTITION BY un, group_id) AS created
    FROM (
        SELECT * FROM valid_grants
        UNION ALL BY NAME
        SELECT un, group_id, balance AS amount, on_limit, off_limit FROM usable_quotas
    )
)
SELECT
    un, group_id, sum(amount)::BIGINT AS balance,
    first(on_limit ORDER BY granted_at NULLS FIRST, grant_id) AS on_limit,
    first(off_limit ORDER BY granted_at NULLS FIRST, grant_id) AS off_limit,
    grants, created
FROM (SELECT * FROM entries QUALIFY resets = max(resets) OVER (PARTITION BY un, group_id))
GROUP BY un, group_id, grants, created
