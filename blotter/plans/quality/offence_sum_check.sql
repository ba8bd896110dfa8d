-- needs: facts
SELECT source_table, state, district, year, total_ipc_crimes AS stated_total,
       CAST(murder AS BIGINT) + kidnapping + dacoity + robbery + burglary + theft + riots
           + cheating + arson + other_ipc_crimes AS offence_sum
FROM facts WHERE stated_total <> offence_sum
