-- Each spelling's key, and its total on a scale from the least (0) to the greatest (1).
-- needs: facts
SELECT state, state_key, total_crimes,
       coalesce((total_crimes - min(total_crimes) OVER ())
                / nullif(max(total_crimes) OVER () - min(total_crimes) OVER (), 0), 0) AS intensity
FROM (SELECT state, state_key, sum(total_ipc_crimes) AS total_crimes
      FROM facts WHERE state IS NOT NULL GROUP BY ALL)
