SELECT un, group_id
FROM (SELECT DISTINCT * FROM quotas)
GROUP BY un, group_id
HAVING count(*) > 1
    OR un IS NULL OR group_id IS NULL
    OR bool_or(balance IS NULL OR on_limit IS NULL OR off_limit IS NULL)
