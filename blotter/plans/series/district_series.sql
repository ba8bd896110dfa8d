-- needs: facts
SELECT state_key, district_key, year, max(total_ipc_crimes) AS total_crimes
FROM facts
WHERE state_key IS NOT NULL AND district_key <> 'TOTAL'
  AND year BETWEEN 2001 AND 2014 AND total_ipc_crimes >= 0
GROUP BY state_key, district_key, year
