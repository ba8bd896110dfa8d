-- needs: facts
SELECT state, district, year, total_ipc_crimes FROM facts
