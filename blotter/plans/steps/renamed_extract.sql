SELECT * RENAME (states_uts AS state, total_cognizable_ipc_crimes AS total_ipc_crimes)
FROM district_crimes_2014
