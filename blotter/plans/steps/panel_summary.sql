-- needs: panel_statistics
SELECT total_crimes AS sum, mean_crimes AS mean, max_crimes AS max, min_crimes AS min
FROM panel_statistics
