-- needs: district_series
SELECT *, median(abs(total_crimes - median_total)) OVER district AS median_deviation
FROM (SELECT *, median(total_crimes) OVER (PARTITION BY state_key, district_key) AS median_total
      FROM district_series)
WINDOW district AS (PARTITION BY state_key, district_key)
QUALIFY count(*) OVER district >= 5 AND median_deviation > 0
    AND abs(total_crimes - median_total) > 5 * median_deviation
