-- needs: state_series
WITH lines AS (
    SELECT state_key, avg(year) AS mean_year, avg(total_crimes) AS mean_total,
           arg_max(total_crimes, year) AS latest,
           CASE WHEN count(DISTINCT year) = 1 OR count(DISTINCT total_crimes) = 1 THEN 0
                ELSE regr_slope(total_crimes, year) / (1 + 0.3 / stddev_pop(total_crimes))
           END AS slope
    FROM state_series WHERE year <= 2012 GROUP BY ROLLUP (state_key)
), tests AS (
    SELECT year, total_crimes, latest AS last_value,
           mean_total + slope * (year - mean_year) AS per_state,
           (SELECT p.mean_total + p.slope * (year - p.mean_year)
            FROM lines AS p WHERE p.state_key IS NULL) AS pooled
    FROM state_series JOIN lines USING (state_key) WHERE year > 2012
)
SELECT model, year, count(*) AS test_rows, sqrt(avg(pow(prediction - total_crimes, 2))) AS rmse,
       avg(abs(prediction - total_crimes)) AS mae
FROM tests UNPIVOT (prediction FOR model IN (pooled, per_state, last_value))
GROUP BY model, year
