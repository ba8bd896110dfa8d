-- needs: trend_coefficients
SELECT CAST(year AS INTEGER) AS year, intercept + slope * year AS prediction
FROM (SELECT *, unnest(generate_series(2015, 2020)) AS year FROM trend_coefficients)
