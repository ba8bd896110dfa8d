-- needs: facts
SELECT state, year, sum(total_ipc_crimes) AS total_crimes FROM facts GROUP BY state, year
