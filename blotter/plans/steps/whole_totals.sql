-- needs: spelling_totals
SELECT *, CAST(trunc(total_crimes) AS BIGINT) AS whole_crimes FROM spelling_totals
