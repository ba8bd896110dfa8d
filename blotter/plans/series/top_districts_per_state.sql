-- needs: district_series
SELECT state_key,
       CAST(row_number() OVER (PARTITION BY state_key ORDER BY total_crimes DESC, district_key)
            AS INTEGER) AS rank,
       district_key, total_crimes,
       total_crimes / nullif(sum(total_crimes) OVER (PARTITION BY state_key), 0) AS share
FROM (SELECT state_key, district_key, sum(total_crimes) AS total_crimes
      FROM district_series GROUP BY ALL)
QUALIFY rank <= 10
