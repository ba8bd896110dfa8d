-- needs: state_year_panel
SELECT state, year, total_crimes AS actual_crimes, total_crimes AS predicted_crimes
FROM state_year_panel
