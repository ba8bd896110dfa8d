-- needs: state_series
WITH ranked AS (
    SELECT state_key, year, total_crimes,
           row_number() OVER (PARTITION BY year ORDER BY total_crimes DESC, state_key) AS rank
    FROM state_series
)
SELECT ranked.*, earlier.rank - ranked.rank AS places_risen
FROM ranked LEFT JOIN ranked AS earlier
     ON earlier.state_key = ranked.state_key AND earlier.year = ranked.year - 1
