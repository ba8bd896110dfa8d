"""Log row counts using Spark observations, which avoid an extra pass over the data."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)


@contextmanager
def logged_counts(
    df: DataFrame, subject: str, rows: str = "count(*)", **others: str
) -> Iterator[DataFrame]:
    """Yield an observed ``df``, then log ``rows`` and any other SQL aggregates on exit.

    The block must write or materialize the yielded DataFrame directly. If another shuffle follows
    the observation, Spark drops the metrics when there are no rows.
    """
    metrics = [
        F.expr(expr).alias(name) for name, expr in {"rows": rows, **others}.items()
    ]
    observation = Observation()
    yield df.observe(observation, *metrics)
    summary = ", ".join(
        f"{name}={count or 0}" for name, count in observation.get.items()
    )
    logger.info("%s: %s", subject, summary)
