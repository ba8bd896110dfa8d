-- needs: totals_by_state
SELECT state, [total_crimes] AS features FROM totals_by_state
