-- needs: facts
SELECT state, sum(total_ipc_crimes) AS total_crimes FROM facts GROUP BY state
