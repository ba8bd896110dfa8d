-- needs: state_year_panel, spelling_totals
SELECT count(*) AS panel_rows, sum(total_crimes) AS total_crimes, avg(total_crimes) AS mean_crimes,
       max(total_crimes) AS max_crimes, min(total_crimes) AS min_crimes,
       (SELECT max(total_crimes) FROM spelling_totals) AS max_state_total,
       (SELECT min(total_crimes) FROM spelling_totals) AS min_state_total
FROM state_year_panel
