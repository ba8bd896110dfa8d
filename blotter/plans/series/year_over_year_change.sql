-- needs: district_series
SELECT *,
       total_crimes - max(total_crimes) OVER year_before AS change,
       change / nullif(max(total_crimes) OVER year_before, 0) AS growth,
       avg(total_crimes) OVER (district RANGE 2 PRECEDING) AS moving_mean
FROM district_series
WINDOW district AS (PARTITION BY state_key, district_key ORDER BY year),
       year_before AS (PARTITION BY state_key, district_key ORDER BY year
                       RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
