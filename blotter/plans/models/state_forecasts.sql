-- needs: state_series
WITH lines AS (
    SELECT state_key, CAST(count(*) AS INTEGER) AS training_years,
           avg(year) AS mean_year, avg(total_crimes) AS mean_total,
           CASE WHEN count(DISTINCT total_crimes) = 1 THEN 0
                ELSE regr_slope(total_crimes, year) / (1 + 0.3 / stddev_pop(total_crimes))
           END AS slope
    FROM state_series GROUP BY state_key
)
SELECT state_key, CAST(year AS INTEGER) AS year, training_years,
       mean_total + slope * (year - mean_year) AS prediction
FROM (SELECT *, unnest(generate_series(2015, 2020)) AS year FROM lines)
