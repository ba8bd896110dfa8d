-- One row per offence of each extract row that has a state and is no subtotal.
-- needs: extract_rows
SELECT state_key, district_key, year, offence, cases
FROM extract_rows UNPIVOT INCLUDE NULLS (cases FOR offence IN (
    murder, kidnapping, dacoity, robbery, burglary, theft, riots, cheating, arson, other_ipc_crimes
))
WHERE state_key IS NOT NULL AND district_key IS DISTINCT FROM 'TOTAL'
