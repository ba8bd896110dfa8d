-- The names of the extracts sort in the order in which they are added.
-- needs: facts
SELECT state, year, sum(total_ipc_crimes) AS total_crimes, count(*) AS fact_rows,
       max(source_table) AS last_source
FROM facts GROUP BY state, year
