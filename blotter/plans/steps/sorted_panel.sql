-- needs: state_year_panel
SELECT * FROM state_year_panel ORDER BY state NULLS FIRST, year NULLS FIRST
