-- needs: state_year_panel
SELECT CAST(year AS INTEGER) AS year, count(total_crimes) AS panel_rows
FROM state_year_panel FULL JOIN generate_series(2001, 2020) AS calendar (year) USING (year)
GROUP BY ALL
