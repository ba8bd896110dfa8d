-- needs: top_states
SELECT state, total_crimes FROM top_states
