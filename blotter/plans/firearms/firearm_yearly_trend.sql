-- needs: firearm_rows
WITH kept AS (
    SELECT *, count(DISTINCT year) OVER (PARTITION BY state_key) = 10 AS steady
    FROM firearm_rows
    WHERE state_key IS NOT NULL AND year BETWEEN 2001 AND 2010 AND victims IS NOT NULL
)
SELECT year, count(DISTINCT state_key) AS states, CAST(sum(victims) AS BIGINT) AS victims,
       count(DISTINCT state_key) FILTER (steady) AS steady_states,
       CAST(coalesce(sum(victims) FILTER (steady), 0) AS BIGINT) AS steady_victims
FROM kept GROUP BY year
