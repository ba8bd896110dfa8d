-- needs: yearly_totals
SELECT CAST(row_number() OVER (ORDER BY total_crimes DESC, year) AS INTEGER) AS rank, *
FROM yearly_totals QUALIFY rank <= 10
