-- needs: state_intensities
SELECT state, state_key || '<br>Total Crimes: ' || CAST(trunc(total_crimes) AS BIGINT) AS label
FROM state_intensities
