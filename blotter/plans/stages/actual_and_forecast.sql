-- needs: state_year_panel, forecast_trend
SELECT 'actual' AS kind, state, year,
       total_crimes AS actual_crimes, total_crimes AS predicted_crimes
FROM state_year_panel
UNION ALL
SELECT 'forecast', NULL, year, NULL, prediction FROM forecast_trend
