-- needs: state_series
WITH bounds AS (
    SELECT year, min(total_crimes) AS low, max(total_crimes) AS high FROM state_series GROUP BY year
)
SELECT state_key, year, lat, lon, total_crimes,
       coalesce((total_crimes - low) / nullif(high - low, 0), 0) AS intensity,
       5 + 15 * intensity AS radius, 100 - 50 * intensity AS lightness
FROM state_series JOIN bounds USING (year) JOIN state_coords USING (state_key)
