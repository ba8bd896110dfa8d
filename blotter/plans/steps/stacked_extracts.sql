-- needs: extract_rows
SELECT raw_state AS state, raw_district AS district, year, total_ipc_crimes FROM extract_rows
