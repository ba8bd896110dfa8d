-- needs: panel_statistics, top_states, yearly_totals
WITH entries (section, position, label, amount) AS (
    SELECT 1, 1, 'Total Crimes (2001-2014)', total_crimes FROM panel_statistics
    UNION ALL SELECT 1, 2, 'Average Crimes per Record', mean_crimes FROM panel_statistics
    UNION ALL SELECT 1, 3, 'Maximum Crimes in Single Year-State', max_crimes FROM panel_statistics
    UNION ALL SELECT 1, 4, 'Minimum Crimes in Single Year-State', min_crimes FROM panel_statistics
    UNION ALL SELECT 2, rank, rank || '. ' || state, total_crimes FROM top_states
    UNION ALL SELECT 3, rank() OVER (ORDER BY year), 'Year ' || year, total_crimes
              FROM yearly_totals
)
SELECT section, CAST(position AS INTEGER) AS position,
       format('  {}: {:,}', label, CAST(trunc(amount) AS BIGINT)) AS line
FROM entries WHERE amount IS NOT NULL
