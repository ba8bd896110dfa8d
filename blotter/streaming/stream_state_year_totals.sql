-- needs: return_history
SELECT state_key, year, count(*) AS districts, CAST(sum(total_crimes) AS DOUBLE) AS total_crimes
FROM return_history WHERE valid_to IS NULL AND total_crimes IS NOT NULL
GROUP BY state_key, year
