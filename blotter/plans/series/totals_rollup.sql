-- needs: district_series
SELECT CASE grouping(state_key, district_key, year)
           WHEN 1 THEN 'district' WHEN 2 THEN 'state_year' WHEN 3 THEN 'state' WHEN 6 THEN 'year'
           ELSE 'all' END AS level,
       state_key, district_key, year, sum(total_crimes) AS total_crimes, count(*) AS figures,
       count(DISTINCT (state_key, district_key)) AS districts
FROM district_series
GROUP BY GROUPING SETS ((state_key, district_key), (state_key, year), (state_key), (year), ())
HAVING count(*) > 0
