"""Run a streaming job over a backlog."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeloom.schemas import TableSpec
from gaugeloom.sources.tables import Table
from gaugeloom.streaming.runner import StreamSettings


def process_backlog(
    job: Callable[..., StreamingQuery],
    stream: DataFrame,
    *inputs,
    into: TableSpec,
    **options
) -> DataFrame:
    """Run ``job(stream, *inputs, table, settings, **options)`` until caught up; return the new sink table's rows."""
    spark = stream.sparkSession
    table = Table.fresh(spark, into)
    job(
        stream, *inputs, table, StreamSettings.for_backlog(spark), **options
    ).awaitTermination()
    return table.read()
