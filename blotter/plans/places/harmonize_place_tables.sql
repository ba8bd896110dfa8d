-- needs: place_cells
SELECT state_key, year,
       CASE place WHEN 'residence' THEN 'residential_premises'
                  WHEN 'riverorsea' THEN 'river_and_sea'
                  WHEN 'bank' THEN 'banks'
                  WHEN 'commest' THEN 'commercial_establishments'
                  WHEN 'otherplaces' THEN 'other_places'
                  ELSE place END AS place,
       offence,
       CAST(sum(cell) FILTER (measure = 'cases') AS BIGINT) AS cases,
       sum(cell) FILTER (measure = 'value') AS stolen_value
FROM place_cells WHERE NOT is_copy AND state_key NOT LIKE 'TOTAL (%' AND place <> 'total'
GROUP BY ALL
