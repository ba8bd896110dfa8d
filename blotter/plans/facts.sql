-- The extract rows that have a numeric total.
-- needs: extract_rows
SELECT * FROM extract_rows WHERE total_ipc_crimes IS NOT NULL
