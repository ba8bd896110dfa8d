-- needs: facts
SELECT year, sum(total_ipc_crimes) AS total_crimes FROM facts GROUP BY year
