-- needs: spelling_totals
SELECT * FROM spelling_totals ORDER BY total_crimes DESC, state
