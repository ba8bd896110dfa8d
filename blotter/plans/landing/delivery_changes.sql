-- needs: prepare_facts_from_files
WITH comparisons AS (
    SELECT file_name, file_id,
           lag(file_id) OVER (PARTITION BY file_name ORDER BY received_at, file_id)
               AS previous_file_id
    FROM extract_files QUALIFY previous_file_id IS NOT NULL
), sides AS (
    SELECT file_name, comparisons.file_id, previous_file_id,
           nullif(upper(regexp_replace(state, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '')
               AS state_key,
           nullif(upper(regexp_replace(district, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '')
               AS district_key,
           year,
           sum(total_ipc_crimes) FILTER (WHERE fact.file_id = previous_file_id) AS old_total,
           sum(total_ipc_crimes) FILTER (WHERE fact.file_id = comparisons.file_id) AS new_total
    FROM (SELECT *, unnest([file_id, previous_file_id]) AS delivery FROM comparisons) AS comparisons
    JOIN prepare_facts_from_files AS fact ON fact.file_id = delivery
    GROUP BY ALL
)
SELECT *,
       CASE WHEN old_total IS NULL THEN 'added'
            WHEN new_total IS NULL THEN 'removed'
            WHEN round(abs(new_total - old_total), 7) >= 0.01 THEN 'changed'
       END AS change
FROM sides WHERE change IS NOT NULL
