-- needs: whole_totals
SELECT state, format('{:,}', whole_crimes) AS printed FROM whole_totals
