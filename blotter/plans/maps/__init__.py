"""Map layers built from the corrected crime totals."""
