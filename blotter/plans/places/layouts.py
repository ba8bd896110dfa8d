"""Column layouts of the yearly wide-format place tables.

Jobs aggregate and join in wide format, with each measure as an array, and explode to one row per
place and offence only at the end. This limits shuffles to one row per state.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.expressions import to_sql_literals
from blotter.functions.text import canonical_key
from blotter.operators.columns import normalize_columns
from blotter.operators.facts import IS_GRAND_TOTAL, TABLE_ALIASES
from blotter.sources.tables import (
    ALL_PLACES,
    COLUMN_TYPES,
    PLACES_2013,
    PLACES_2014,
    PROPERTY_OFFENCES,
    read_table,
)

# Maps place names spelled differently in 2014 to their 2013 names.
STANDARD_PLACES = {
    "residence": "residential_premises",
    "riverorsea": "river_and_sea",
    "bank": "banks",
    "commest": "commercial_establishments",
    "otherplaces": "other_places",
}


@dataclass(frozen=True)
class PlaceLayout:
    """Layout of one year's table, with a column per place, offence and measure in ``suffixes``."""

    table: str
    year: int
    places: Sequence[str]
    suffixes: Mapping[str, str]

    def column(self, place: str, offence: str, measure: str) -> str:
        """Return the column name for a place, offence and measure."""
        return f"{place}_{offence}{self.suffixes[measure]}"

    def columns(self) -> list[str]:
        """Return all measure column names, including the totals across places."""
        combinations = product(
            (*self.places, ALL_PLACES), PROPERTY_OFFENCES, self.suffixes
        )
        return [self.column(*combination) for combination in combinations]

    def number(self, column: str) -> str:
        """Build SQL to make a column safe to sum: widen integers and null out non-finite doubles."""
        return {
            "int": f"bigint({column})",
            "bigint": f"double({column})",
            "double": f"if(abs({column}) < double('inf'), {column}, NULL)",
        }[COLUMN_TYPES[self.table][column]]

    def sums(self, measure: str, place_groups: Iterable[Sequence[str]]) -> Column:
        """Build an array of sums per place group and offence. All-null inputs sum to null."""

        def build_total_sql(places: Sequence[str], offence: str) -> str:
            sum_exprs = [
                f"sum({self.number(self.column(place, offence, measure))})"
                for place in places
            ]
            if len(sum_exprs) == 1:
                return sum_exprs[0]
            total_sql = " + ".join(f"zeroifnull({expr})" for expr in sum_exprs)
            return f"nvl2(coalesce({', '.join(sum_exprs)}), {total_sql}, NULL)"

        total_exprs = (
            build_total_sql(*combination)
            for combination in product(place_groups, PROPERTY_OFFENCES)
        )
        return F.expr(f"array({', '.join(total_exprs)})")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw rows, normalizing column names so the state name is in ``state``."""
        return normalize_columns(read_table(spark, data_dir, self.table), TABLE_ALIASES)

    def distinct_rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the rows deduplicated on ``state_key`` and all measure columns."""
        keyed_df = self.read(spark, data_dir).withColumn(
            "state_key", canonical_key("state")
        )
        return keyed_df.drop("state", "year").distinct()

    def per_state(
        self, spark: SparkSession, data_dir: str, **sums: Column
    ) -> DataFrame:
        """Compute named aggregates per state, excluding duplicates, subtotals and null keys."""
        states_df = self.distinct_rows(spark, data_dir).filter(f"NOT {IS_GRAND_TOTAL}")
        return states_df.groupBy("state_key").agg(
            *(sums[name].alias(name) for name in sums)
        )


LAYOUT_2013 = PlaceLayout("place_crimes_2013", 2013, PLACES_2013, {"cases": ""})
LAYOUT_2014 = PlaceLayout(
    "place_crimes_2014", 2014, PLACES_2014, {"cases": "_cases", "value": "_value"}
)
LAYOUTS = (LAYOUT_2013, LAYOUT_2014)


def explode_by_place_and_offence(
    wide_df: DataFrame, places: Iterable[str], *array_cols: str
) -> DataFrame:
    """Explode ``sums`` arrays to one row per place and offence. Null arrays yield null values."""
    place_names, offences = zip(*product(places, PROPERTY_OFFENCES))
    arrays_sql = ", ".join(
        [
            f"array({to_sql_literals(place_names)})",
            f"array({to_sql_literals(offences)})",
            *(f"coalesce({array_col}, array())" for array_col in array_cols),
        ]
    )
    passthrough_cols = [name for name in wide_df.columns if name not in array_cols]
    aliases_sql = ", ".join(["place", "offence", *array_cols])
    return wide_df.selectExpr(
        *passthrough_cols, f"inline(arrays_zip({arrays_sql})) AS ({aliases_sql})"
    )
