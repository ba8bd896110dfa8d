-- needs: district_series
WITH tests AS (
    SELECT test.total_crimes - avg(past.total_crimes) AS surprise,
           test.year - avg(past.year) AS distance,
           count(DISTINCT past.total_crimes) = 1 AS flat,
           regr_slope(past.total_crimes, past.year) AS slope,
           stddev_pop(past.total_crimes) AS deviation,
           unnest([0, 0.3, 3, 30, 300, 3000]::DOUBLE[]) AS penalty
    FROM district_series AS test JOIN district_series AS past USING (state_key, district_key)
    WHERE test.year >= 2012 AND past.year < test.year
    GROUP BY state_key, district_key, test.year, test.total_crimes
)
SELECT penalty, count(*) AS test_rows,
       sqrt(avg(pow(surprise - if(flat, 0, slope / (1 + penalty / deviation)) * distance, 2)))
           AS rmse,
       row_number() OVER (ORDER BY rmse, penalty) = 1 AS best
FROM tests GROUP BY penalty
