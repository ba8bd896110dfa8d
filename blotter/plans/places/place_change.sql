-- needs: harmonize_place_tables
SELECT *, cases_2014 - cases_2013 AS change, change / nullif(cases_2013, 0) AS growth
FROM (SELECT state_key,
             CASE WHEN place IN ('atm', 'religious_places') THEN 'other_places'
                  ELSE place END AS place,
             offence,
             CAST(sum(cases) FILTER (year = 2013) AS BIGINT) AS cases_2013,
             CAST(sum(cases) FILTER (year = 2014) AS BIGINT) AS cases_2014
      FROM harmonize_place_tables GROUP BY ALL)
