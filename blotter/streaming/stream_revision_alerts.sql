-- needs: keyed_returns, district_series
SELECT return_id, state_key, district_key, year, total_crimes AS published_total,
       total_ipc_crimes AS returned_total, total_ipc_crimes / total_crimes AS ratio
FROM keyed_returns JOIN district_series USING (state_key, district_key, year)
WHERE total_crimes > 0
  AND (total_ipc_crimes >= 2 * total_crimes OR total_ipc_crimes <= total_crimes / 2)
