-- uses: checked_backlog
SELECT
    * EXCLUDE (reason),
    if(type = 7, greatest(duration, 0), 1) AS lines,
    row_number() OVER (ORDER BY id) AS place
FROM checked_backlog
WHERE reason IS NULL
