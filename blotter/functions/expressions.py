"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, expr

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Raw headers contain dots, slashes and spaces."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string as an exact column name."""
    return col(quoted(value)) if isinstance(value, str) else value


def sql_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, allowing ``selectExpr`` syntax in ``agg``."""
    return [expr(expression) for expression in expressions]


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of escaped SQL literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that Catalyst does not inline it into downstream filters."""
    return explode(array(value))


def column_function(
    build: Callable[[Column], Column],
) -> Callable[[ColumnOrName], Column]:
    """Decorate ``build`` to also accept a column name, caching its expression per name.

    Each step of building an expression is a JVM call, and nearly all jobs start from the same few
    cleaning expressions.
    """

    @lru_cache(maxsize=128)
    def build_for_name(_context: SparkContext, name: str) -> Column:
        return build(as_column(name))

    @wraps(build)
    def wrapper(value: ColumnOrName) -> Column:
        if isinstance(value, str):
            return build_for_name(SparkContext.getOrCreate(), value)
        return build(value)

    return wrapper
