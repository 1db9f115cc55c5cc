"""Registry and runner for the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from featurerec.queries import (
    graphs,
    jobs,
    models,
    recommendations,
    reports,
    steps,
    streams,
)
from featurerec.sources.tables import overwrite

QueryFunction = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, QueryFunction] = {
    name: func
    for module in (steps, jobs, recommendations, reports, graphs, models, streams)
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    spark: SparkSession, query_name: str, data_dir: str, output_dir: str
) -> None:
    """Run a built-in query on ``data_dir`` and write the result to ``output_dir`` as Parquet."""
    if query_name not in QUERIES:
        raise ValueError(
            f"There is no query {query_name!r}. Choose from: {', '.join(sorted(QUERIES))}."
        )
    overwrite(QUERIES[query_name](spark, data_dir), output_dir)
