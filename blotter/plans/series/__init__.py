"""Jobs on the deduplicated totals: one per district and year, with no double counting."""
