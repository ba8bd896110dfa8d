-- needs: spelling_totals
SELECT state, row_number() OVER largest_first AS rank, total_crimes,
       sum(total_crimes) OVER largest_first / nullif(sum(total_crimes) OVER (), 0) AS running_share
FROM spelling_totals WINDOW largest_first AS (ORDER BY total_crimes DESC, state)
