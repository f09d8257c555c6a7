-- uses: accepted
SELECT id, lines FROM accepted
