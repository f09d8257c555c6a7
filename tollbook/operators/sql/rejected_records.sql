-- uses: checked_backlog
SELECT * EXCLUDE (payer) FROM checked_backlog WHERE reason IS NOT NULL
