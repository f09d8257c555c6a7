-- uses: dialled_records
SELECT r.*, p.*
FROM dialled_records r
LEFT JOIN number_plan p ON starts_with(r.dialled, p.prefix)
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY length(p.prefix) DESC) = 1
