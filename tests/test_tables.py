"""Test output tables, topics and the shared folder."""

from dataclasses import replace
from types import SimpleNamespace

import pytest

from gaugeloom.schemas import OUTGOING_MESSAGES, TableSpec
from gaugeloom.sources import topics
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.tables import (
    StreamTable,
    Table,
    publish_snapshot,
    read_last_days,
    read_parquet,
)
from gaugeloom.sources.workspace import SHARED_FOLDER_SETTING, get_shared_folder
from gaugeloom.streaming.runner import write_to_sink
from tests.support import at, deliver, create_df, collect_tuples

LOG_SPEC = TableSpec("name string, ts timestamp", day_of="ts")
TODAY = int(at(0).timestamp()) // 86_400
KEYED_SPEC = TableSpec("name string, level int", key=("name",))


@pytest.fixture
def log(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "log"), LOG_SPEC)


def add(table: Table, *rows: tuple, label: str | None = None) -> None:
    table.append(create_df(table.spark, table.layout, rows), label)


def test_new_table_is_empty_with_expected_schema(log):
    assert log.read().dtypes == list(LOG_SPEC.types.items())
    assert log.read().isEmpty()


def test_empty_batch_writes_nothing(log):
    add(log)
    assert log.batch_count() == 0


def test_labelled_append_is_idempotent_across_compaction(spark, log):
    for label in ("b-10", "b-1", "b-1"):
        add(log, (label, None), label=label)
    log.compact()
    add(log, ("b-1", None), label="b-1")
    assert log.batch_count() == 1
    assert collect_tuples(read_parquet(spark, log.folder.path, LOG_SPEC)) == [
        ("b-1", None),
        ("b-10", None),
    ]


def test_failed_write_commits_nothing(spark, log, tmp_path):
    add(log, ("kept", at(0)))
    paths_before = sorted(tmp_path.rglob("*"))
    failing_df = spark.range(4).selectExpr(
        "if(id = 3, raise_error('Broken'), 'lost') AS name", "now() AS ts"
    )
    for write in (log.append, log.replace):
        with pytest.raises(Exception, match="Broken"):
            write(failing_df)
    assert [
        path for path in sorted(tmp_path.rglob("*")) if "_draft" not in str(path)
    ] == paths_before


def test_replace_fails_on_concurrent_append_without_data_loss(spark, log, monkeypatch):
    add(log, ("first", at(0)))
    original_write = log._write

    def write_with_concurrent_append(*args, **kwargs):
        add(Table(spark, log.folder.path, LOG_SPEC), ("second", at(1)))
        original_write(*args, **kwargs)

    monkeypatch.setattr(log, "_write", write_with_concurrent_append)
    with pytest.raises(OSError, match="while it was rewritten"):
        log.replace(log.read())
    assert log.read().count() == 2


def test_rewrite_fails_on_append_after_read_without_data_loss(log):
    add(log, ("first", at(0)))
    with pytest.raises(OSError, match="while it was rewritten"):
        log.rewrite(lambda df: add(log, ("second", at(1))) or df)
    assert log.read().count() == 2


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEYED_SPEC)
    for rows in ([("a", 3), (None, 3), ("b", 3)], [("a", 1), (None, None)]):
        table.upsert(create_df(spark, KEYED_SPEC, rows))
    table.compact()
    table.upsert(create_df(spark, KEYED_SPEC, [("b", 2)]))
    assert collect_tuples(table.read()) == [(None, None), ("a", 1), ("b", 2)]


def test_table_is_partitioned_by_utc_day(log):
    add(log, ("before", at(-1)), ("after", at(0)), ("undated", None))
    assert collect_tuples(log.read([TODAY])) == [("after", at(0))]


def test_lookback_read_prunes_day_partitions(spark, log):
    add(
        log,
        *(
            (str(day_offset), at(86_400 * day_offset + 30))
            for day_offset in range(-3, 1)
        ),
        ("undated", None),
    )
    for now, expected_days in ((None, ["-1", "0"]), (at(-86_400), ["-1", "-2"])):
        assert [
            name
            for name, _ in collect_tuples(
                read_last_days(spark, log.folder.path, LOG_SPEC, 300, now)
            )
        ] == expected_days


def test_streaming_reader_receives_each_appended_row_exactly_once(
    spark, log, tmp_path, settings
):
    sink = Table(spark, str(tmp_path / "copy"), LOG_SPEC)
    for i in range(3):
        write_to_sink(log.stream(), sink, settings).awaitTermination()
        add(
            log,
            (str(i), at(86_400 * (i // 2))),
            label=["stream-1", "backfill-1", None][i],
        )
        log.compact(quiet_seconds=3600)
    for _ in range(2):
        write_to_sink(log.stream(), sink, settings).awaitTermination()
        log.compact()
    assert collect_tuples(sink.read(), "name") == [("0",), ("1",), ("2",)]


def test_table_rejects_directory_with_unmanaged_files(spark, tmp_path):
    with pytest.raises(ValueError, match="not a table's"):
        Table(spark, deliver(tmp_path, LOG_SPEC, [("foreign", None)]), LOG_SPEC)


def test_compaction_rejects_mismatched_schema(spark, log):
    add(log, ("a", at(0)))
    add(log, ("b", at(0)))
    with pytest.raises(ValueError, match="would lose"):
        Table(spark, log.folder.path, KEYED_SPEC).compact()


def test_stream_table_deletes_only_its_own_versions(spark, tmp_path):
    for _ in range(2):
        table = StreamTable(spark, str(tmp_path), KEYED_SPEC)
        for level in range(4):
            table.replace(create_df(spark, KEYED_SPEC, [("a", level)]))
    version_names = [folder.name[:21] for folder in tmp_path.glob("day=*/*")]
    assert sorted(version_names) == [
        "_superseded-version-3",
        "_superseded-version-4",
        "version=7",
        "version=8",
    ]


def test_append_and_lookback_do_not_list_batches_in_other_partitions(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), replace(LOG_SPEC, key=("name", "ts")))
    listing_sizes = []
    original_entries = Folder._entries
    monkeypatch.setattr(
        Folder,
        "_entries",
        lambda *args: listing_sizes.append(len(listing := original_entries(*args)))
        or listing,
    )
    listing_totals = []
    for _ in range(4):
        add(table, ("old", at(-86_400 * 3)))
        table.replace(create_df(spark, LOG_SPEC, [("new", at(0))]), [TODAY])
        listing_sizes.clear()
        add(table, ("new", at(1)))
        assert (
            len(read_last_days(spark, table.folder.path, LOG_SPEC, 300).inputFiles())
            == 2
        )
        listing_totals.append(sum(listing_sizes))
    assert len(set(listing_totals)) == 1


def test_retry_completes_append_interrupted_between_partitions(log, monkeypatch):
    rows = [("a", at(-1)), ("b", at(0))]
    original_move_to = Folder.move_to
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_to", lambda *args: original_move_to(*args) or 1 / 0)
        add(log, *rows, label="b-1")
    add(log, *rows, label="b-1")
    assert collect_tuples(log.read()) == rows


def test_plain_parquet_read_has_no_duplicates_after_compaction(spark, log):
    for name in "ab":
        add(log, (name, at(0)))
    log.compact()
    assert collect_tuples(spark.read.parquet(log.folder.path), "name") == [
        ("a",),
        ("b",),
    ]


def test_partially_published_snapshot_is_ignored(spark, tmp_path):
    publish_snapshot(
        create_df(spark, LOG_SPEC, [("first", None)]), str(tmp_path), LOG_SPEC
    )
    deliver(tmp_path / "version=2", LOG_SPEC, [("half", None)])
    first_snapshot_df = read_parquet(spark, str(tmp_path), LOG_SPEC)
    publish_snapshot(
        create_df(spark, LOG_SPEC, [("second", at(0))]), str(tmp_path), LOG_SPEC
    )
    assert collect_tuples(first_snapshot_df) == [("first", None)]
    assert collect_tuples(read_parquet(spark, str(tmp_path), LOG_SPEC)) == [
        ("second", at(0))
    ]


def test_folder_topic_assigns_sequential_ids_to_duplicate_records(spark, tmp_path):
    topic = topics.FolderTopic(str(tmp_path / "topic"))
    for label in ("a", "b", "a"):
        topic.send(
            create_df(
                spark, OUTGOING_MESSAGES, [(label.encode(), b"{}", at(0))] * 5
            ).repartition(7),
            label,
        )
    assert collect_tuples(topic.read(spark), "msg_id", "msg_key") == list(
        enumerate("aaaaabbbbb")
    )


def test_shared_folder_setting_is_required_on_cluster():
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_kafka_topic_reads_from_earliest_offset_with_rate_limit():
    assert topics.open_topic("kafka://one:9092,two:9092/readings", 500).read_options(
        tasks=64, paced=True
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="Expected kafka://"):
        topics.open_topic("kafka://one:9092")


def test_kafka_records_get_distinct_ids_in_offset_order(spark):
    rows = [
        (b"m", b"{}", at(0), offset, partition)
        for offset in (0, 1, 2**40)
        for partition in (0, 1, 999)
    ]
    records_df = create_df(
        spark, f"{OUTGOING_MESSAGES.ddl}, offset bigint, partition int", rows
    )
    ids = [row.msg_id for row in topics.from_kafka_records(records_df).collect()]
    assert ids == sorted(set(ids))


def test_extra_columns_are_encoded_as_kafka_headers(spark):
    records_df = create_df(
        spark, f"{OUTGOING_MESSAGES.ddl}, channel string", [(b"m", b"{}", at(0), "vib")]
    )
    assert collect_tuples(topics.to_kafka_records(records_df)) == [
        (b"m", b"{}", [{"key": "channel", "value": b"vib"}])
    ]
