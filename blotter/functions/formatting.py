"""Format totals for display on the map and in the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, isnan, lit, replace, when

from blotter.functions.expressions import ColumnOrName, as_column, column_function


@column_function
def truncate_measure(measure: Column) -> Column:
    """Truncate the measure toward zero to a whole number, without rounding."""
    truncated = measure - measure % 1
    return when(~isnan(truncated), truncated)


@column_function
def format_thousands(measure: Column) -> Column:
    """Format the truncated measure with thousands separators, such as ``1,234``."""
    return format_number(truncate_measure(measure), 0)


@column_function
def marker_lightness(intensity: Column) -> Column:
    """Return HSL lightness in percent: white (100) at intensity 0, full red (50) at intensity 1."""
    return 100 - 50 * intensity


@column_function
def intensity_color(intensity: Column) -> Column:
    """The CSS colour of a marker, such as ``hsl(0, 100%, 87.5%)``."""
    return concat(
        lit("hsl(0, 100%, "), marker_lightness(intensity).cast("string"), lit("%)")
    )


def marker_radius(intensity: ColumnOrName, base: float = 5, span: float = 15) -> Column:
    """Return the radius in pixels, from ``base`` at intensity 0 to ``base + span`` at intensity 1."""
    return base + span * as_column(intensity)


def format_marker_label(
    key: ColumnOrName, total: ColumnOrName, caption: str = "Total Crimes"
) -> Column:
    """The pop-up text of a marker, such as ``GOA<br>Total Crimes: 1234``."""
    formatted_total = replace(format_thousands(total), lit(","))
    return concat(as_column(key), lit(f"<br>{caption}: "), formatted_total)
