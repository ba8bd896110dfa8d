-- needs: state_ranking
SELECT CAST(rank AS INTEGER) AS rank, state, total_crimes FROM state_ranking WHERE rank <= 10
