-- needs: training_rows, trend_coefficients
SELECT *, total_crimes - prediction AS residual
FROM (SELECT *, (SELECT intercept + slope * year FROM trend_coefficients) AS prediction
      FROM training_rows)
