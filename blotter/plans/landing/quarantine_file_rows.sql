-- needs: file_rows
SELECT file_id, line_number, reason, line FROM file_rows WHERE reason IS NOT NULL
