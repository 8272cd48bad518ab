"""Run the predefined analyses in ``plans`` by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastemine.plans import (
    clusters,
    graphs,
    ingestion,
    itemsets,
    recommenders,
    summaries,
    upkeep,
)
from tastemine.sinks.output import OutputFolder


def available_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``plans`` modules, keyed by name."""
    return {
        name: member
        for module in (
            summaries,
            ingestion,
            itemsets,
            recommenders,
            clusters,
            graphs,
            upkeep,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def analyze(
    spark: SparkSession, analysis: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined analysis on a data folder and write its rows to the ``result`` table.

    Any other outputs of the analysis are written to the same folder.
    """
    analysis_fn = available_analyses().get(analysis)
    if analysis_fn is None:
        raise ValueError(
            f"unknown analysis {analysis!r}; choose one of: {', '.join(available_analyses())}"
        )
    folder = OutputFolder(spark, output)
    options = (
        {"output": folder.root}
        if "output" in inspect.signature(analysis_fn).parameters
        else {}
    )
    return folder.write_table("result", analysis_fn(spark, data_dir, **options))
