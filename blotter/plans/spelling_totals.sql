-- The sum of the facts per spelling of a state.
-- needs: facts
SELECT state, sum(total_ipc_crimes) AS total_crimes
FROM facts WHERE state IS NOT NULL GROUP BY state
