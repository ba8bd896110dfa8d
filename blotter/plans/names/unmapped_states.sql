-- needs: facts
SELECT state_key, list(DISTINCT state ORDER BY state) AS spellings, count(*) AS fact_rows,
       sum(total_ipc_crimes) AS total_crimes,
       total_crimes / (SELECT nullif(sum(total_ipc_crimes), 0) FROM facts) AS share
FROM facts ANTI JOIN state_coords USING (state_key)
WHERE state_key IS NOT NULL GROUP BY state_key
