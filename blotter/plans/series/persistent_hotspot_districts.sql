-- needs: district_series
WITH hot AS (
    SELECT * FROM district_series
    QUALIFY (rank() OVER (PARTITION BY year ORDER BY total_crimes DESC) - 1) * 10
            < count(*) OVER (PARTITION BY year)
), runs AS (
    SELECT *, year - rank() OVER (PARTITION BY state_key, district_key ORDER BY year) AS run
    FROM hot
)
SELECT state_key, district_key, min(year) AS first_year, max(year) AS last_year,
       sum(total_crimes) AS total_crimes
FROM runs GROUP BY state_key, district_key, run HAVING count(*) >= 3
