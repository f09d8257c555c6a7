-- uses: checked_backlog
SELECT id, reason FROM checked_backlog
