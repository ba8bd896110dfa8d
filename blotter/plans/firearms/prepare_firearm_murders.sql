-- needs: firearm_rows
SELECT state_key, year, victims,
       CASE WHEN licensed IS NULL AND victims >= unlicensed THEN victims - unlicensed
            ELSE licensed END AS licensed,
       CASE WHEN unlicensed IS NULL AND victims >= licensed THEN victims - licensed
            ELSE unlicensed END AS unlicensed,
       CASE WHEN licensed IS NULL AND victims >= unlicensed THEN 'derived'
            WHEN unlicensed IS NULL AND victims >= licensed THEN 'derived'
            WHEN victims IS NULL OR licensed IS NULL OR unlicensed IS NULL THEN 'incomplete'
            WHEN licensed + unlicensed = victims THEN 'ok'
            ELSE 'mismatch' END AS status
FROM firearm_rows
