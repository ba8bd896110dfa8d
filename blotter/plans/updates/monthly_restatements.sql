-- needs: district_series, return_history
WITH months AS (
    SELECT year, CAST(date_trunc('month', valid_from) AS DATE) AS filing_month, count(*) AS returns
    FROM return_history GROUP BY ALL
), versions AS (
    SELECT year, total_crimes, valid_from, coalesce(valid_to, 'infinity') AS valid_to
    FROM return_history
    UNION ALL
    SELECT year, series.total_crimes, TIMESTAMP '-infinity', coalesce(valid_from, 'infinity')
    FROM district_series AS series
    LEFT JOIN (FROM return_history WHERE version = 1) USING (state_key, district_key, year)
), standing AS (
    SELECT year, filing_month, returns,
           sum(if(valid_from < filing_month AND valid_to >= filing_month, total_crimes, 0))
               AS opening,
           sum(if(valid_from < next_month AND valid_to >= next_month, total_crimes, 0)) AS closing
    FROM (SELECT *, filing_month + INTERVAL 1 MONTH AS next_month FROM months)
    JOIN versions USING (year) GROUP BY ALL
)
SELECT year, filing_month, returns, closing - opening AS change, closing AS total_crimes
FROM standing
