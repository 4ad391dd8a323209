"""Registry of named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.plans import (
    alerts,
    configuration,
    evaluation,
    features,
    history,
    ingest,
    kpi,
    models,
    panels,
    signals,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        kpi,
        history,
        panels,
        alerts,
        configuration,
        features,
        signals,
        models,
        evaluation,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
