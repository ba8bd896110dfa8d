-- needs: file_lines
WITH renamed AS (
    SELECT file_id, ['state', 'district', 'year', 'total_ipc_crimes'] AS wanted,
           [CASE WHEN field IN ('STATE/UT', 'States/UTs') THEN 'state'
                 WHEN field IN ('DISTRICT', 'District') THEN 'district'
                 WHEN field IN ('YEAR', 'Year') THEN 'year'
                 WHEN field IN ('TOTAL IPC CRIMES', 'Total Cognizable IPC crimes')
                     THEN 'total_ipc_crimes'
                 WHEN field = 'Other IPC crimes' THEN 'other_ipc_crimes'
                 ELSE field END
            FOR field IN coalesce(fields, [])] AS names
    FROM extract_files LEFT JOIN (FROM file_lines WHERE is_header) USING (file_id)
)
SELECT file_id, names,
       [name FOR name IN wanted IF name IN names] AS kept,
       [name FOR name IN wanted IF name NOT IN names] AS missing,
       len([name FOR name IN names IF name IN wanted]) > len(kept) AS clash
FROM renamed
