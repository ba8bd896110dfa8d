-- Each line of each file that is not blank, with its unquoted fields.
WITH split AS (
    SELECT file_id,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM extract_files
), numbered AS (
    SELECT file_id, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_number,
           unnest(lines) AS line
    FROM split
)
SELECT *,
       line_number = min(line_number) OVER (PARTITION BY file_id) AS is_header,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields,
       [nullif(regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
        FOR field IN fields] AS cells
FROM numbered WHERE regexp_matches(line, '[^\x00-\x20]')
