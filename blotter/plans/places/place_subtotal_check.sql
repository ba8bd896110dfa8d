-- needs: place_cells
WITH measures AS (
    SELECT 2013 AS year, column_name FROM (DESCRIBE place_crimes_2013)
    UNION ALL
    SELECT 2014 AS year, column_name FROM (DESCRIBE place_crimes_2014)
)
SELECT year, column_name,
       sum(cell) FILTER (state_key = 'TOTAL (NATIONWIDE)') AS stated,
       sum(cell) FILTER (state_key IS NULL OR state_key NOT LIKE 'TOTAL (%') AS summed,
       abs(stated - summed) < 0.01 AS agrees
FROM measures LEFT JOIN (FROM place_cells WHERE NOT is_copy) USING (year, column_name)
WHERE column_name NOT IN ('state_ut', 'states_uts', 'year')
GROUP BY year, column_name
