-- needs: keyed_returns
SELECT return_id, state_key, district_key, year,
       CAST(row_number() OVER figure AS INTEGER) AS version,
       total_ipc_crimes AS total_crimes, filed_at AS valid_from,
       lead(filed_at) OVER figure AS valid_to
FROM keyed_returns
WHERE state_key IS NOT NULL AND district_key IS NOT NULL
  AND year IS NOT NULL AND filed_at IS NOT NULL
WINDOW figure AS (PARTITION BY state_key, district_key, year ORDER BY filed_at, return_id)
