-- needs: spelling_totals
SELECT min(total_crimes) AS least, max(total_crimes) AS greatest FROM spelling_totals
