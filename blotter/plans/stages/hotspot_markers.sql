-- needs: state_intensities
SELECT state, state_key, lat, lon, total_crimes, intensity,
       5 + 15 * intensity AS radius,
       100 - 50 * intensity AS lightness,
       'hsl(0, 100%, ' || lightness || '%)' AS color,
       state_key || '<br>Total Crimes: ' || CAST(trunc(total_crimes) AS BIGINT) AS label
FROM state_intensities JOIN state_coords USING (state_key)
