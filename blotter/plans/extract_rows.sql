-- Every row of the three extracts with clean names, keys, and a null for a junk year or total.
WITH stacked AS (
    SELECT 'district_crimes_2001_2012' AS source_table, state_ut AS raw_state,
           CAST(year AS VARCHAR) AS raw_year, total_ipc_crimes AS raw_total,
           * EXCLUDE (state_ut, year, total_ipc_crimes)
    FROM district_crimes_2001_2012
    UNION ALL BY NAME
    SELECT 'district_crimes_2013' AS source_table, state_ut AS raw_state,
           CAST(year AS VARCHAR) AS raw_year, CAST(total_ipc_crimes AS VARCHAR) AS raw_total,
           * EXCLUDE (state_ut, year, total_ipc_crimes)
    FROM district_crimes_2013
    UNION ALL BY NAME
    SELECT 'district_crimes_2014' AS source_table, states_uts AS raw_state,
           year AS raw_year, total_cognizable_ipc_crimes AS raw_total,
           * EXCLUDE (states_uts, year, total_cognizable_ipc_crimes, remarks)
    FROM district_crimes_2014
), trimmed AS (
    SELECT * RENAME (district AS raw_district),
           nullif(regexp_replace(raw_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS state,
           nullif(regexp_replace(district, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS district,
           regexp_replace(raw_year, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year_text,
           regexp_replace(raw_total, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS total_text
    FROM stacked
)
SELECT *,
       nullif(upper(regexp_replace(state, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '')
           AS state_key,
       nullif(upper(regexp_replace(district, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '')
           AS district_key,
       CASE WHEN regexp_full_match(year_text, '[+-]?\d+')
            THEN TRY_CAST(year_text AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(total_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(total_text AS DOUBLE))
            THEN TRY_CAST(total_text AS DOUBLE) END AS total_ipc_crimes
FROM trimmed
