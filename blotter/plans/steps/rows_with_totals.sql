-- needs: stacked_extracts
SELECT * FROM stacked_extracts WHERE total_ipc_crimes IS NOT NULL
