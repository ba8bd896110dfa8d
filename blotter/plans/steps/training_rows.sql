-- needs: state_year_panel
SELECT * FROM state_year_panel WHERE year BETWEEN 2001 AND 2014
