-- needs: prepare_facts
SELECT CAST(row_number() OVER (ORDER BY state NULLS FIRST, district NULLS FIRST, year NULLS FIRST,
                                        total_ipc_crimes) AS INTEGER) AS position, *
FROM prepare_facts QUALIFY position <= 10
