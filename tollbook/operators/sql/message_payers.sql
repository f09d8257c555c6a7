-- uses: checked_backlog
SELECT id, payer FROM checked_backlog WHERE type = 7
