-- needs: district_series
WITH calendar AS (
    SELECT state_key, district_key,
           CAST(unnest(generate_series(min(year), max(year))) AS INTEGER) AS year
    FROM district_series GROUP BY state_key, district_key
), bracketed AS (
    SELECT state_key, district_key, calendar.year,
           max({'year': s.year, 'total': total_crimes}) FILTER (s.year <= calendar.year) AS earlier,
           min({'year': s.year, 'total': total_crimes}) FILTER (s.year >= calendar.year) AS later
    FROM calendar JOIN district_series AS s USING (state_key, district_key)
    GROUP BY state_key, district_key, calendar.year
)
SELECT state_key, district_key, year,
       CASE WHEN earlier.year = year THEN earlier.total
            ELSE (earlier.total * (later.year - year) + later.total * (year - earlier.year))
                 / (later.year - earlier.year) END AS total_crimes,
       earlier.year <> year AS filled
FROM bracketed
