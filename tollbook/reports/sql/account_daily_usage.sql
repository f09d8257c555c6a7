-- uses: billable, record_accounts
SELECT
    coalesce(a.account, a.un) AS account, starttime::DATE AS usage_day,
    count(*) AS records, count(DISTINCT a.un) AS phones,
    count(*) FILTER (a.type = 1) AS calls,
    sum(if(a.type = 1, greatest(duration - waitdur, 0), 0))::BIGINT AS talk_seconds,
    count(*) FILTER (a.type = 7) AS messages,
    sum(if(a.type = 7, greatest(duration - waitdur, 0), 0))::BIGINT AS segments
FROM billable
JOIN record_accounts a USING (id)
WHERE starttime IS NOT NULL
GROUP BY 1, 2
