-- uses: accepted
SELECT id, if(type = 7, 'sms', 'other') AS route FROM accepted
