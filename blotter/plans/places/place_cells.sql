-- Every measure cell of both place tables, null unless finite. A row that repeats an earlier one in
-- its key and all its measures is marked as a copy.
WITH numbered AS (
    SELECT 2013 AS year, row_id, state, column_name, CAST(cell AS DOUBLE) AS cell
    FROM (SELECT row_number() OVER () AS row_id, state_ut AS state, * EXCLUDE (state_ut, year)
          FROM place_crimes_2013)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, state))))
    UNION ALL
    SELECT 2014 AS year, row_id, state, column_name, CAST(cell AS DOUBLE) AS cell
    FROM (SELECT row_number() OVER () AS row_id, states_uts AS state, * EXCLUDE (states_uts, year)
          FROM place_crimes_2014)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, state))))
), whole_rows AS (
    SELECT year, row_id, state,
           nullif(upper(regexp_replace(
               regexp_replace(state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS state_key,
           list({'column_name': column_name, 'cell': cell} ORDER BY column_name) AS cells
    FROM numbered GROUP BY year, row_id, state
), marked AS (
    SELECT year, row_id, state, state_key, unnest(cells, recursive := true),
           row_id > min(row_id) OVER (PARTITION BY year, state_key, cells) AS is_copy
    FROM whole_rows
)
SELECT * EXCLUDE (cell),
       regexp_extract(column_name, '^(.+)_(dacoity|robbery|burglary|theft)', 1) AS place,
       regexp_extract(column_name, '^(.+)_(dacoity|robbery|burglary|theft)', 2) AS offence,
       CASE WHEN column_name LIKE '%value' THEN 'value' ELSE 'cases' END AS measure,
       CASE WHEN isfinite(cell) THEN cell END AS cell
FROM marked
