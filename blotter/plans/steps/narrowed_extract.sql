-- needs: renamed_extract
SELECT state, district, year, total_ipc_crimes FROM renamed_extract
