-- needs: located_states
WITH cells AS (
    SELECT CAST(floor(2 * lat) AS INTEGER) AS cell_row,
           CAST(floor(2 * lon) AS INTEGER) AS cell_column,
           count(*) AS states, sum(total_crimes) AS total_crimes,
           first(state_key ORDER BY total_crimes DESC, state_key) AS top_state
    FROM located_states GROUP BY cell_row, cell_column
)
SELECT cell_row, cell_column, states, total_crimes,
       coalesce((total_crimes - min(total_crimes) OVER ())
                / nullif(max(total_crimes) OVER () - min(total_crimes) OVER (), 0), 0) AS intensity,
       top_state
FROM cells
