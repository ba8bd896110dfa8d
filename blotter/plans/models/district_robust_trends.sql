-- needs: district_series
WITH slopes AS (
    SELECT state_key, district_key,
           median((later.total_crimes - earlier.total_crimes) / (later.year - earlier.year))
               AS slope
    FROM district_series AS earlier JOIN district_series AS later USING (state_key, district_key)
    WHERE earlier.year < later.year GROUP BY state_key, district_key
)
SELECT state_key, district_key, CAST(count(*) AS INTEGER) AS training_years, slope,
       median(total_crimes + slope * (2015 - year)) AS forecast_2015
FROM district_series JOIN slopes USING (state_key, district_key)
GROUP BY state_key, district_key, slope
