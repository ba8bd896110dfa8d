-- needs: facts
SELECT state_key, district_key, year, count(*) AS fact_rows,
       count(DISTINCT total_ipc_crimes) AS distinct_totals,
       min(total_ipc_crimes) AS min_total, max(total_ipc_crimes) AS max_total,
       sum(total_ipc_crimes) - max_total AS excess
FROM facts WHERE state_key IS NOT NULL AND district_key <> 'TOTAL' AND year IS NOT NULL
GROUP BY state_key, district_key, year HAVING count(*) > 1
