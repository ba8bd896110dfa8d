-- needs: facts, district_series
SELECT *
FROM (SELECT state_key, year, count(*) AS districts, sum(total_crimes) AS total_crimes
      FROM district_series GROUP BY ALL)
JOIN (SELECT state_key, year, sum(total_ipc_crimes) AS uncorrected_total FROM facts GROUP BY ALL)
USING (state_key, year)
