-- needs: state_year_panel
SELECT * FROM state_year_panel
