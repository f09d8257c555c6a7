-- uses: dialled_records
WITH dials AS (
    SELECT *, count(*) OVER (PARTITION BY un) AS size
    FROM (SELECT DISTINCT un, dialled FROM dialled_records WHERE dir = 1 AND un <> '' AND bn <> '')
    QUALIFY size >= 6
)
SELECT
    a.un AS un_a, b.un AS un_b, count(*) AS shared,
    shared / (a.size + b.size - shared) AS jaccard
FROM dials a
JOIN dials b ON a.dialled = b.dialled AND a.un < b.un
GROUP BY a.un, b.un, a.size, b.size
HAVING jaccard >= 0.5
