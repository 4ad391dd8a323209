"""Repair, compaction, retention and backfill jobs for the stored readings, KPIs and predictions."""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeloom.domain import LATENESS_SECONDS
from gaugeloom.functions import clock
from gaugeloom.functions.sensors import has_machine_and_timestamp
from gaugeloom.operators import features, forest, history, ingest, kpi
from gaugeloom.operators.temporal import get_reference_time
from gaugeloom.sources.models import load_model
from gaugeloom.sources.tables import BATCH_COLUMN, Table
from gaugeloom.sources.workspace import materialise

# Marker indicating that the initial load of a raw readings table is complete.
_LOADED = "_loaded"


def quarantine_messages(messages: DataFrame, table: Table) -> None:
    """Overwrite ``table`` with the invalid messages, including their rejection reasons and original payloads."""
    table.replace(ingest.find_invalid_messages(messages))


def repair_kpi(readings: DataFrame, table: Table) -> None:
    """Recompute and upsert the minutes that have late readings. Pass all readings of the period to be repaired."""
    table.upsert(kpi.minutes_with_late_readings(readings))


def repair_kpi_from_archive(
    archive: DataFrame, table: Table, since: datetime | None = None
) -> None:
    """Upsert the closed one-minute windows that have more readings in the raw archive than in the KPI table.

    This covers late readings, as well as windows that the stream dropped after seeing a far-future timestamp.
    If ``since`` is given, the repair starts at the window containing it.
    """
    latest_arrival = get_reference_time(archive, time="received_at")
    stored_kpis = table.read()
    window_filter = (
        clock.add_seconds("ts", clock.MINUTE + LATENESS_SECONDS) <= latest_arrival
    )
    if since:
        archive = archive.filter(F.col("reading_day") >= clock.utc_day(F.lit(since)))
        window_filter &= F.col("ts") >= clock.period_start(F.lit(since), clock.MINUTE)
    join_keys = list(table.layout.key)
    stored_counts = stored_kpis.filter(window_filter).select(
        *join_keys, F.col("reading_count").alias("stored_count")
    )
    joined = (
        kpi.mean_per_type(ingest.decode_timestamped_readings(archive))
        .filter(window_filter)
        .join(stored_counts, join_keys, "left")
    )
    table.upsert(
        joined.filter(F.col("reading_count") > F.coalesce("stored_count", F.lit(0)))
    )


def compact_scores(
    scores: DataFrame, compacted_table: Table, quarantine_table: Table
) -> None:
    """Store one prediction per reading. Rows lacking a machine or timestamp have no usable key and are quarantined."""
    quarantine_table.replace(scores.filter(~has_machine_and_timestamp()))
    compacted_table.replace(
        history.deduplicate_scores(scores.filter(has_machine_and_timestamp()))
    )


def apply_retention(
    raw_table: Table,
    rollup_table: Table,
    retention_days: int = 7,
    now: datetime | None = None,
    initial: DataFrame | None = None,
) -> None:
    """Downsample readings older than ``retention_days`` to one-minute means and delete them from ``raw_table``.

    Only the expired day partitions and the one containing the cutoff are rewritten. A partition's means are written
    before any of its readings are deleted, under a batch label that identifies the source partition version. If a run
    fails in between, the next run detects those means and writes only the delta. Finally, each minute's partial
    aggregates are merged into one weighted mean, which also covers readings that arrive after their minute was
    downsampled.

    Args:
        raw_table: Table of full-resolution readings.
        rollup_table: Table of one-minute means for expired readings.
        retention_days: Number of days to keep readings at full resolution.
        now: Reference time for the cutoff. Defaults to the latest reading's timestamp.
        initial: Readings for the initial load. The first run loads them and does nothing else.
    """
    is_initial_load = initial is not None and not (raw_table.folder / _LOADED).exists()
    latest_readings = (
        initial if is_initial_load else raw_table.read([raw_table.last_day()])
    )
    reference_seconds = (
        now.timestamp()
        if now
        else latest_readings.agg(F.unix_seconds(F.max("ts"))).first()[0] or 0
    )
    cutoff = (
        int(reference_seconds // clock.MINUTE) * clock.MINUTE
        - retention_days * clock.DAY
    )
    if is_initial_load:
        retained, means = history.split_by_age(initial, cutoff)
        rollup_table.append(means, "initial")
        raw_table.append(retained, "initial")
        (raw_table.folder / _LOADED).create()
        return

    def downsample_expired(
        readings: DataFrame, days: set[int], batch_prefix: str
    ) -> DataFrame | None:
        retained, means = history.split_by_age(readings, cutoff)
        if rollup_table.has_batch(batch_prefix, days):
            stored_means = rollup_table.read(
                days, F.col(BATCH_COLUMN).startswith(batch_prefix)
            )
            means = history.fold_means(
                means.unionByName(
                    stored_means.withColumn("reading_count", -F.col("reading_count"))
                )
            )
        rollup_table.append(means, f"{batch_prefix}{uuid.uuid4().hex}")
        return retained if rollup_table.has_batch(batch_prefix, days) else None

    expired_versions = {
        day: version
        for day, version in raw_table.versions().items()
        if day is not None and day * clock.DAY < cutoff
    }
    for version in set(expired_versions.values()):
        days = {day for day in expired_versions if expired_versions[day] == version}
        raw_table.rewrite(
            partial(downsample_expired, days=days, batch_prefix=f"raw-v{version}-"),
            days,
        )
    rollup_table.compact(fold=history.fold_means)


def backfill_scores(
    readings: DataFrame, predictions_table: Table, model_path: str
) -> DataFrame:
    """Score the stored readings that have no prediction, append the results, and return the appended rows."""
    model, version = load_model(readings.sparkSession, model_path)
    tables = {
        "stored": readings.filter(has_machine_and_timestamp()),
        "scored": predictions_table.read().filter(has_machine_and_timestamp()),
    }
    distinct_readings = materialise(
        history.flag_table_presence(tables).filter("stored")
    )
    unscored = features.build_reading_features(distinct_readings).filter(
        ~F.col("scored")
    )
    scored = forest.with_predictions(unscored, model)
    batch_label = f"backfill-{uuid.uuid4().hex}"
    predictions_table.append(
        scored.withColumns({"msg_id": F.lit(None), "model_version": F.lit(version)}),
        batch_label,
    )
    return predictions_table.read(only=F.col(BATCH_COLUMN) == batch_label)
