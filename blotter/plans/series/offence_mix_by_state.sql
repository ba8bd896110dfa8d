-- needs: offence_cases
SELECT *,
       cases / nullif(sum(cases) OVER (PARTITION BY state_key), 0) AS share,
       share / nullif(sum(cases) OVER (PARTITION BY offence) / nullif(sum(cases) OVER (), 0), 0)
           AS relative_share
FROM (SELECT state_key, offence, CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases
      FROM offence_cases GROUP BY ALL)
