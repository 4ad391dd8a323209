"""Test that task count scales with input volume while task size stays bounded. All readings are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gaugeloom import schemas
from gaugeloom.operators import ingest
from gaugeloom.operators.features import add_true_and_batch_lags
from gaugeloom.operators.skew import TASK_ROWS_SETTING
from gaugeloom.plans.ingest import stream_raw_archive
from gaugeloom.sources.tables import Table
from gaugeloom.sources.topics import FolderTopic
from tests.support import (
    at,
    deliver,
    create_df,
    payload,
    session_settings,
    collect_tuples,
)


def count_rows_per_file(folder: Path) -> list[int]:
    return [pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet")]


def messages(count: int) -> list[tuple]:
    return [
        (n, f"m{n % 20}", payload(f"m{n % 20}", 40 + n, at(n)), at(n))
        for n in range(count)
    ]


def test_topic_send_limits_input_files_per_task(spark, tmp_path):
    for message in messages(40):
        source_path = deliver(tmp_path / "source", schemas.SENSOR_MESSAGES, [message])
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.send(
        ingest.encode(ingest.decode_valid_readings(spark.read.parquet(source_path)))
    )
    assert topic.read(spark).select("msg_id").distinct().count() == 40
    assert max(count_rows_per_file(tmp_path / "topic")) <= 4
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_raw_archive_limits_input_files_per_task(spark, tmp_path):
    random_payload = random.Random(1).randbytes(500_000)
    for msg_id in range(40):
        deliver(
            tmp_path / "sensor_messages.parquet",
            schemas.SENSOR_MESSAGES,
            [(msg_id, "m", random_payload, at(msg_id))],
        )
    archived_df = stream_raw_archive(spark, str(tmp_path))
    rows_per_file = [
        row_count
        for _, row_count in archived_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 40
    assert max(rows_per_file) <= 4


def test_lag_partition_count_scales_with_row_count(spark):
    readings_df = ingest.decode_valid_readings(
        create_df(spark, schemas.SENSOR_MESSAGES, messages(100))
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
        lagged_df = add_true_and_batch_lags(readings_df, batch_seconds=60)
    assert lagged_df.rdd.getNumPartitions() == 10
    assert collect_tuples(lagged_df) == collect_tuples(
        add_true_and_batch_lags(readings_df, batch_seconds=60)
    )
