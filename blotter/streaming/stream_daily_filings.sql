-- needs: keyed_returns
SELECT CAST(filed_at AS DATE) AS filing_day, count(*) AS filed,
       count(*) FILTER (total_ipc_crimes IS NULL) AS withdrawn,
       count(*) FILTER (received_at > filed_at + INTERVAL 24 HOURS) AS late
FROM keyed_returns WHERE filed_at IS NOT NULL GROUP BY filing_day
