-- needs: place_cells
SELECT year, state, offence, measure,
       sum(cell) FILTER (place = 'total') AS stated, sum(cell) FILTER (place <> 'total') AS summed
FROM place_cells GROUP BY year, row_id, state, offence, measure
HAVING count(cell) = count(*) AND abs(stated - summed) >= 0.01
