"""Job discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "plans.stages.preparation",
    "plans.stages.analysis",
    "plans.stages.presentation",
    "plans.stages.runner",
    "plans.landing.files",
    "plans.quality.extracts",
    "plans.quality.sketches",
    "plans.names.states",
    "plans.names.districts",
    "plans.series.districts",
    "plans.series.states",
    "plans.maps.layers",
    "plans.maps.areas",
    "plans.places.comparisons",
    "plans.places.checks",
    "plans.firearms.victims",
    "plans.updates.corrections",
    "plans.updates.panel",
    "plans.models.forecasts",
    "plans.models.validation",
    "plans.models.clusters",
    "streaming.ingest",
    "streaming.totals",
    "streaming.monitoring",
    "plans.steps.extracts",
    "plans.steps.totals",
    "plans.steps.display",
    "plans.steps.models",
    "plans.steps.exports",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public ``(spark, data_dir)`` functions by name, in definition order."""
    modules = [import_module(f"blotter.{name}") for name in JOB_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
