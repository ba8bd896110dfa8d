-- needs: facts
SELECT state_key, year,
       sum(total_ipc_crimes) FILTER (district_key = 'TOTAL') AS stated_total,
       sum(total_ipc_crimes) FILTER (district_key IS DISTINCT FROM 'TOTAL') AS detail_total,
       stated_total - detail_total AS difference,
       CASE WHEN stated_total IS NULL THEN 'no_subtotal'
            WHEN detail_total IS NULL THEN 'no_details'
            WHEN abs(difference) < 0.01 THEN 'match'
            ELSE 'mismatch' END AS status
FROM facts WHERE state_key IS NOT NULL AND year IS NOT NULL
GROUP BY state_key, year
