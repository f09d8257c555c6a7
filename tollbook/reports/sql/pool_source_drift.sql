-- uses: pool_rows
SELECT *
FROM (
    SELECT
        id,
        unnest(['un', 'bn', 'duration', 'tag', 'region']) AS column_name,
        unnest([p.un, p.bn, p.duration::VARCHAR, p.tag, p.region]) AS pool_value,
        unnest([s.un, s.bn, s.duration::VARCHAR, s.tag, s.region]) AS source_value
    FROM cdr_pool p
    JOIN pool_rows s USING (id)
)
WHERE pool_value IS DISTINCT FROM source_value
UNION ALL
SELECT id, 'id', id::VARCHAR, NULL FROM cdr_pool ANTI JOIN cdr USING (id)
