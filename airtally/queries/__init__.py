"""Entry points that run each job or analysis as `query(spark, data_dir)` on Parquet tables.

`dataset.Dataset` describes the directory layout. A query runs the same job as the CLI, writes its
outputs, tables and checkpoints to a new scratch directory, and returns the result. Where SQL can
express that result, a DuckDB statement is defined next to the query and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtally.queries import (
    airports,
    batch,
    carriers,
    estimates,
    ingest,
    network,
    quality,
    routes,
    serving,
    streams,
    trips,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    jobs = (ingest, batch, serving, trips, streams)
    analyses = (quality, carriers, airports, routes, network, estimates)
    return {
        name: function
        for module in (*jobs, *analyses)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
