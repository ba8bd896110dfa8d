-- needs: state_year_panel
SELECT CAST(row_number() OVER (ORDER BY state NULLS FIRST, year NULLS FIRST) AS INTEGER)
           AS position, *
FROM state_year_panel QUALIFY position <= 10
