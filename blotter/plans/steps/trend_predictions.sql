-- needs: forecast_trend
SELECT * FROM forecast_trend
