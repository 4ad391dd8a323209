"""Helpers to build small inputs and to compare results."""

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from gaugeloom.schemas import PLANT_TABLES, TableSpec
from gaugeloom.session import build_session

MIDNIGHT = datetime(2025, 3, 10, tzinfo=UTC)

# The tests run thousands of tiny jobs, which the optimising JIT compiler would only slow down. Use vfork because,
# without its native library, Hadoop spawns a process for every local file it creates.
_JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=vfork",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def build_local_session() -> SparkSession:
    """Build the test SparkSession, using a time zone far from UTC to expose any time zone dependence."""
    spark = build_session(
        "gaugeloom-tests",
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(_JAVA_OPTIONS),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark config values. The keys are unset on exit, so they must not already be set."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after :data:`MIDNIGHT`."""
    return MIDNIGHT + timedelta(seconds=seconds)


def create_arrow_table(layout: TableSpec, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from rows whose values follow the column order of ``layout``."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in layout.types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(layout.columns, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, layout: TableSpec | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows and a table spec or DDL schema string."""
    return spark.createDataFrame(
        create_arrow_table(
            TableSpec(layout) if isinstance(layout, str) else layout, rows
        )
    )


def time_text(timestamp: datetime | None) -> str | None:
    """Format a UTC timestamp in the ISO 8601 format used by the devices."""
    return timestamp and timestamp.isoformat(timespec="seconds").replace("+00:00", "Z")


def payload(
    machine_id: str | None,
    value: float,
    timestamp: datetime | None,
    sensor: str = "temperature",
) -> bytes:
    """Build a well-formed JSON sensor message."""
    fields = {
        "machine_id": machine_id,
        "valeur": value,
        "timestamp": time_text(timestamp),
        "type_capteur": sensor,
    }
    return json.dumps(fields).encode()


def deliver(folder: Path, layout: TableSpec, rows: Iterable[Sequence]) -> str:
    """Atomically add a Parquet file to a streaming source directory and return the directory path."""
    folder.mkdir(exist_ok=True)
    pq.write_table(create_arrow_table(layout, rows), folder / "_incoming")
    (folder / "_incoming").rename(folder / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def read_plant_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a plant table as tuples without using Spark."""
    return [
        tuple(row.values())
        for row in collect_dicts(pq.read_table(f"{data_dir}/{table_name}.parquet"))
    ]


def pairwise_auc(labelled_scores: Iterable[tuple[float, int]]) -> float | None:
    """Compute ROC AUC from (score, label) rows by comparing every faulty score with every normal score."""
    labelled_scores = list(labelled_scores)
    faulty, normal = (
        np.array([score for score, label in labelled_scores if label == target])
        for target in (1, 0)
    )
    return (
        float((np.sign(faulty[:, None] - normal).mean() + 1) / 2)
        if faulty.size and normal.size
        else None
    )


def write_plant(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all plant tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, table_spec in PLANT_TABLES.items():
        pq.write_table(
            create_arrow_table(table_spec, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the plant tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in PLANT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"FROM read_parquet('{files}', can_have_nan = true)"
            ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return _cast_to_utc(
        result.toArrow() if isinstance(result, DataFrame) else result
    ).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the SQL query result."""
    expected = _cast_to_utc(run_sql(sql, data_dir))
    assert df.columns == expected.column_names
    assert [_ARROW_TYPES[dtype] for _, dtype in df.dtypes] == expected.schema.types
    assert_same_rows(
        collect_tuples(df), (tuple(row.values()) for row in collect_dicts(expected))
    )


def _cast_to_utc(table: pa.Table) -> pa.Table:
    utc_type = _ARROW_TYPES["timestamp"]
    fields = [
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that rounding differences are unlikely to change the row order."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        math.inf if math.isnan(value) else round(value, 7)
        for value in row
        if isinstance(value, float)
    ]
