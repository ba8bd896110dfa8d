-- needs: file_rows
SELECT file_id, state, district,
       CASE WHEN regexp_full_match(year_text, '[+-]?\d+')
            THEN TRY_CAST(year_text AS INTEGER) END AS year,
       CAST(total_text AS DOUBLE) AS total_ipc_crimes
FROM file_rows WHERE reason IS NULL
