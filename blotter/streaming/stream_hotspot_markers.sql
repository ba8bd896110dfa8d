-- needs: stream_state_year_totals
WITH scaled AS (
    SELECT *, coalesce((total_crimes - min(total_crimes) OVER ())
                       / nullif(max(total_crimes) OVER () - min(total_crimes) OVER (), 0),
                       0) AS intensity
    FROM (SELECT state_key, sum(total_crimes) AS total_crimes
          FROM stream_state_year_totals GROUP BY state_key)
)
SELECT state_key, lat, lon, total_crimes, intensity, 5 + 15 * intensity AS radius
FROM scaled JOIN state_coords USING (state_key)
