-- needs: facts
SELECT year, sum(total_ipc_crimes) AS total_crimes FROM facts WHERE year IS NOT NULL GROUP BY year
