-- needs: prepare_facts_from_files
SELECT file_name, prepare_facts_from_files.*
FROM prepare_facts_from_files
JOIN (SELECT DISTINCT ON (file_name) file_name, file_id
      FROM extract_files ORDER BY received_at DESC, file_id DESC) USING (file_id)
