-- Each data line with its fact columns and the reason, if any, why it gives no fact.
-- needs: file_lines, normalize_file_headers
SELECT file_id, line_number, line,
       cells[list_position(names, 'state')] AS state,
       cells[list_position(names, 'district')] AS district,
       cells[list_position(names, 'year')] AS year_text,
       cells[list_position(names, 'total_ipc_crimes')] AS total_text,
       CASE WHEN clash THEN 'header_clash'
            WHEN 'total_ipc_crimes' IN missing THEN 'no_total_column'
            WHEN total_text IS NULL THEN 'missing_total'
            WHEN NOT regexp_full_match(total_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 OR isfinite(TRY_CAST(total_text AS DOUBLE)) IS NOT TRUE THEN 'bad_total'
       END AS reason
FROM file_lines JOIN normalize_file_headers USING (file_id)
WHERE NOT is_header
