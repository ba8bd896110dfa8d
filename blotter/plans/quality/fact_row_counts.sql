-- needs: extract_rows
SELECT name AS source_table,
       count(source_table) AS rows_read,
       count(source_table) FILTER (raw_total IS NULL) AS null_totals,
       count(raw_total) FILTER (total_ipc_crimes IS NULL) AS junk_totals,
       count(total_ipc_crimes) AS rows_kept,
       count(total_ipc_crimes) FILTER (state IS NULL) AS null_states,
       count(total_ipc_crimes) FILTER (year IS NULL) AS null_years
FROM (VALUES ('district_crimes_2001_2012'), ('district_crimes_2013'), ('district_crimes_2014'))
     AS extracts (name)
LEFT JOIN extract_rows ON source_table = name
GROUP BY name
