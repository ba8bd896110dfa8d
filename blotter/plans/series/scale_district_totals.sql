-- needs: district_series
SELECT state_key, district_key, year, total_crimes,
       CASE WHEN low = high THEN 0 ELSE (total_crimes - mean) / deviation END AS scaled_total,
       CASE WHEN low = high THEN 0 ELSE (total_crimes - low) / (high - low) END AS intensity
FROM district_series
JOIN (SELECT year, min(total_crimes) AS low, max(total_crimes) AS high,
             avg(total_crimes) AS mean, stddev_samp(total_crimes) AS deviation
      FROM district_series GROUP BY year) USING (year)
