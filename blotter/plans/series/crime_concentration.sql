-- needs: district_series
WITH ranked AS (
    SELECT year, total_crimes, count(*) OVER (PARTITION BY year) AS n,
           sum(total_crimes) OVER (PARTITION BY year) AS whole,
           row_number() OVER largest_first AS place, sum(total_crimes) OVER largest_first AS reached
    FROM district_series
    WINDOW largest_first AS (PARTITION BY year ORDER BY total_crimes DESC, state_key, district_key)
)
SELECT year, count(*) AS districts, sum(total_crimes) AS total_crimes,
       sum((n + 1 - 2 * place) * total_crimes) / nullif(count(*) * sum(total_crimes), 0) AS gini,
       min(place) FILTER (whole > 0 AND reached >= whole / 2) AS districts_for_half
FROM ranked GROUP BY year
