-- needs: totals_by_state
SELECT state, coalesce((total_crimes - avg(total_crimes) OVER ())
                       / nullif(stddev_samp(total_crimes) OVER (), 0), 0) AS scaled_total
FROM totals_by_state
