-- needs: firearm_rows, offence_cases
SELECT *, victims / nullif(murders, 0) AS share
FROM (SELECT state_key, year, CAST(sum(victims) AS BIGINT) AS victims
      FROM firearm_rows WHERE state_key IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT state_key, year, CAST(sum(cases) AS BIGINT) AS murders
           FROM offence_cases WHERE offence = 'murder' GROUP BY ALL)
USING (state_key, year)
