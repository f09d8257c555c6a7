-- uses: records
SELECT *, if(bn LIKE '8%' AND length(bn) >= 11, bn[2:], bn) AS dialled FROM records
