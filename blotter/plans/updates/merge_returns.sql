-- needs: district_series, return_history
SELECT state_key, district_key, year,
       coalesce(CAST(latest.total_crimes AS DOUBLE), series.total_crimes) AS total_crimes,
       CASE WHEN return_id IS NULL THEN 'extract'
            WHEN series.total_crimes IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin,
       return_id
FROM district_series AS series
FULL JOIN (FROM return_history WHERE valid_to IS NULL) AS latest
     USING (state_key, district_key, year)
WHERE return_id IS NULL OR latest.total_crimes IS NOT NULL
