-- needs: harmonize_place_tables, offence_cases
SELECT *, place_cases - district_cases AS difference
FROM (SELECT state_key, year, offence, CAST(sum(cases) AS BIGINT) AS place_cases
      FROM harmonize_place_tables GROUP BY ALL)
FULL JOIN (SELECT state_key, year, offence, CAST(sum(cases) AS BIGINT) AS district_cases
           FROM offence_cases
           WHERE year IN (2013, 2014) AND offence IN ('dacoity', 'robbery', 'burglary', 'theft')
           GROUP BY ALL)
USING (state_key, year, offence)
