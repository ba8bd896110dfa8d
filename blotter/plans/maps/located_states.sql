-- The total and the position of each state that has valid coordinates.
-- needs: state_series
SELECT state_key, lat, lon, sum(total_crimes) AS total_crimes
FROM state_series JOIN state_coords USING (state_key)
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY state_key, lat, lon
