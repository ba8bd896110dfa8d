"""Statistics over short arrays that may contain nulls, such as one district's yearly values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    flatten,
    get,
    lit,
    sequence,
    shiftright,
    sort_array,
    transform,
    zip_with,
)

from blotter.functions.expressions import column_function


@column_function
def array_median(values: Column) -> Column:
    """Return the exact median of non-null elements, averaging the middle two for an even count."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower = shiftright(size - 1, 1)
        upper = shiftright(size, 1)
        return (get(sorted_values, lower) + get(sorted_values, upper)) / 2

    # Bind the sorted array to a lambda variable to avoid re-sorting it on every reference.
    return transform(array(sort_array(array_compact(values))), median_of_sorted)[0]


@column_function
def median_slope(values: Column) -> Column:
    """Return the Theil-Sen slope (the median pairwise slope) of evenly spaced values."""
    size = F.size(values)

    def slopes_at_lag(lag: Column) -> Column:
        starts = F.slice(values, 1, size - lag)
        ends = F.slice(values, lag + 1, size)
        return zip_with(starts, ends, lambda start, end: (end - start) / lag)

    return array_median(flatten(transform(sequence(lit(1), size), slopes_at_lag)))
