-- needs: file_lines
WITH headers AS (
    SELECT file_id, CAST(generate_subscripts(fields, 1) AS INTEGER) AS position,
           unnest(fields) AS header
    FROM file_lines WHERE is_header
), fits AS (
    SELECT file_id, position, header, line_number, cells[position] AS cell,
           regexp_full_match(cell, '[+-]?\d+') AS digits,
           CASE WHEN cell IS NULL THEN NULL
                WHEN digits AND TRY_CAST(cell AS INTEGER) IS NOT NULL THEN 1
                WHEN digits AND TRY_CAST(cell AS BIGINT) IS NOT NULL THEN 2
                WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN 3
                ELSE 4 END AS width
    FROM headers LEFT JOIN (FROM file_lines WHERE NOT is_header) USING (file_id)
)
SELECT file_id, position, header,
       ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS inferred_type,
       ['int', 'bigint', 'double', 'string'][coalesce(max(width) FILTER (cell <> 'NULL'), 4)]
           AS type_ignoring_null,
       count(line_number) FILTER (cell IS NULL) AS missing_cells
FROM fits GROUP BY file_id, position, header
