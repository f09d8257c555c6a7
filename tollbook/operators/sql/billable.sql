-- uses: records
SELECT *
FROM records
WHERE (handlerid = 8 OR result = 1280)
    AND handlerid IN (SELECT id FROM resourcehandlers WHERE export_flag = 1)
