-- needs: harmonize_place_tables
SELECT place, offence, count(*) AS states, CAST(sum(cases) AS BIGINT) AS cases,
       sum(stolen_value) AS stolen_value, sum(stolen_value) / sum(cases) AS value_per_case,
       median(stolen_value / cases) AS median_value_per_case,
       first(state_key ORDER BY stolen_value DESC, state_key) AS top_state
FROM harmonize_place_tables WHERE year = 2014 AND cases > 0 AND stolen_value IS NOT NULL
GROUP BY place, offence
