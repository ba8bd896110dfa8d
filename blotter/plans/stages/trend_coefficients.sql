-- needs: state_year_panel
WITH training AS (
    SELECT * FROM state_year_panel WHERE year BETWEEN 2001 AND 2014
), fit AS (
    SELECT CASE WHEN count(DISTINCT year) = 1 OR count(DISTINCT total_crimes) = 1 THEN 0
                ELSE regr_slope(total_crimes, year) / (1 + 0.3 / stddev_pop(total_crimes))
           END AS slope,
           avg(total_crimes) - slope * avg(year) AS intercept
    FROM training
)
SELECT (SELECT count(*) FROM training) AS training_rows, slope, intercept,
       (SELECT sqrt(avg(pow(total_crimes - intercept - slope * year, 2))) FROM training) AS rmse
FROM fit
