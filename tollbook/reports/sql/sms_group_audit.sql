-- uses: planned_records
SELECT id, un, dialled, prefix, tag2 AS recorded_group, group_id AS plan_group
FROM planned_records
WHERE type = 7 AND dir = 1 AND bn <> '' AND group_id IS NOT NULL AND tag2 IS DISTINCT FROM group_id
