"""Batch job commands. Each is safe to rerun after an interruption."""

import json
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gaugeloom import schemas
from gaugeloom.cli.login import resolve_database, get_object_store_config
from gaugeloom.domain import ALERT_THRESHOLD
from gaugeloom.functions.clock import DAY, HOUR, MINUTE
from gaugeloom.jobs import configuration, maintenance, pages, training
from gaugeloom.jobs.configuration import Audit, KeyedTable
from gaugeloom.jobs.publishing import ObjectStore
from gaugeloom.operators import alerts, inertia
from gaugeloom.operators.forest import Forest
from gaugeloom.plans.catalogue import QUERIES
from gaugeloom.sources.labelled_set import read_labelled_set, write_labelled_set
from gaugeloom.sources.tables import Table, read_last_days, read_parquet
from gaugeloom.sources.topics import read_archive

# Table schemas supported by ``load`` and ``compact``.
TABLE_SCHEMAS = {
    "readings": schemas.CLEAN_READINGS,
    "enabled-readings": schemas.ENABLED_READINGS,
    "kpi": schemas.KPI,
    "machine-kpi": schemas.MACHINE_KPI,
    "active-machines": schemas.ACTIVE_MACHINES,
    "predictions": schemas.PREDICTIONS,
    "alerts": schemas.ALERTS,
    "notices": schemas.ALERT_NOTICES,
    "alarms": schemas.ALARM_TRANSITIONS,
    "register": schemas.MACHINE_CONFIG,
    "rules": schemas.ALERT_CONFIG,
}

ConfigurationTables = tuple[KeyedTable, KeyedTable]

_BANNER_TEMPLATE = "[{niveau}] {title} {machine_id}: {valeur} {unite}, score {score_anomalie:.2f}. {advice}"


def queries() -> None:
    """List the named queries with a summary of each."""
    width = max(map(len, QUERIES))
    for name, query_fn in QUERIES.items():
        print(f"{name:{width}}  {query_fn.__doc__.splitlines()[0]}")


def query(
    spark: SparkSession, *, name: str, data: str, output: str | None = None
) -> None:
    """Run a named query on a plant data directory; write to a new Parquet directory or show the first rows."""
    result_df = QUERIES[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def board(
    spark: SparkSession,
    *,
    predictions: str | None = None,
    register: str | None = None,
    database: str | None = None,
    jdbc_class: str | None = None,
    now: datetime | None = None,
    look_back: int = 5 * MINUTE,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Print the operator dashboard as one JSON line per sensor type, reading from tables or a database."""
    if db := resolve_database(
        database, jdbc_class, predictions=predictions, register=register
    ):
        board_df = pages.database_board(spark, db, now, look_back, threshold)
    else:
        scores_df = read_last_days(spark, predictions, schemas.SCORES, look_back, now)
        board_df = alerts.board(
            scores_df,
            read_parquet(spark, register, schemas.MACHINE_CONFIG),
            now,
            look_back,
            threshold,
        )
    for row in board_df.collect():
        print(json.dumps(row.asDict()))


def banner(
    spark: SparkSession,
    *,
    predictions: str | None = None,
    database: str | None = None,
    jdbc_class: str | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Print the latest alert with its severity and recommended action, reading from a table or a database."""
    if db := resolve_database(database, jdbc_class, predictions=predictions):
        alert = pages.database_banner(spark, db, threshold).first()
    else:
        alert = alerts.newest_alert(
            read_parquet(spark, predictions, schemas.SCORES), threshold
        ).first()
    print(_BANNER_TEMPLATE.format(**alert.asDict()) if alert else "No alert")


def label(
    spark: SparkSession, *, ticks: str, labelled: str, keep_older: bool = False
) -> None:
    """Generate a labelled dataset from test-bench schedules, superseding the one in the target directory."""
    write_labelled_set(
        inertia.simulate_bench_records(
            read_parquet(spark, ticks, schemas.SCENARIO_TICKS)
        ),
        labelled,
        keep_older,
    )


def publish(
    spark: SparkSession, *, labelled: str, readings: str, store: str, forest: Forest
) -> None:
    """Publish a labelled dataset, a model trained on it, and the stored readings to an object store."""
    labelled_df = read_labelled_set(spark, labelled)
    readings_df = read_parquet(spark, readings, schemas.READINGS)
    print(
        json.dumps(
            ObjectStore.open(spark, store, get_object_store_config()).publish(
                labelled_df, readings_df, forest
            )
        )
    )


def train(spark: SparkSession, *, labelled: str, model: str, forest: Forest) -> None:
    """Train the fault model on a labelled dataset and save it; print the counts and hold-out AUC as JSON."""
    print(json.dumps(training.train(spark, labelled, model, forest).report))


def retrain(
    spark: SparkSession,
    *,
    readings: str,
    reports: str,
    model: str,
    forest: Forest,
    look_back_days: int = 7,
    now: datetime | None = None,
    least_auc: float = 0.6,
) -> None:
    """Retrain on recent readings and fault reports to supersede the saved model; print the metrics as JSON."""
    readings_df = read_last_days(
        spark, readings, schemas.READINGS, look_back_days * DAY, now
    )
    faults_df = read_parquet(spark, reports, schemas.FAULT_REPORTS)
    print(
        json.dumps(
            training.retrain(
                readings_df, faults_df, model, look_back_days, now, forest, least_auc
            ).report
        )
    )


def tune(
    spark: SparkSession, *, labelled: str, model: str, partitions: int | None = None
) -> None:
    """Evaluate six random forest sizes on a labelled dataset and save the best model."""
    training.tune(
        read_labelled_set(spark, labelled), model, partitions=partitions
    ).show()


def backfill(
    spark: SparkSession, *, readings: str, predictions: str, model: str
) -> None:
    """Backfill missing predictions for the stored readings; print the number of rows added as JSON."""
    readings_df = read_parquet(spark, readings, schemas.READINGS)
    table = Table(spark, predictions, schemas.PREDICTIONS)
    print(
        json.dumps(
            {"added": maintenance.backfill_scores(readings_df, table, model).count()}
        )
    )


def configuration_tables(
    spark: SparkSession,
    register: str | None = None,
    rules: str | None = None,
    database: str | None = None,
    jdbc_class: str | None = None,
) -> ConfigurationTables:
    """Return the machine register and alert rules tables, backed by two directories or a database."""
    if db := resolve_database(database, jdbc_class, register=register, rules=rules):
        return configuration.tables_in_database(spark, db)
    return Table(spark, register, schemas.MACHINE_CONFIG), Table(
        spark, rules, schemas.ALERT_CONFIG
    )


def init_config(*, tables: ConfigurationTables, now: datetime | None = None) -> None:
    """Create the machine register and alert rules with default rows, leaving existing rows unchanged."""
    configuration.initialise(*tables, F.lit(now) if now else None)


def apply_changes(
    spark: SparkSession, *, changes: str, tables: ConfigurationTables, audit: str
) -> None:
    """Validate logged change requests, quarantine invalid ones, and merge the rest into the register and rules.

    With a database backend, the audit trail is stored in the database.
    """
    accepted, rejected = (
        Table(spark, f"{audit}/{name}", schemas.CHECKED_CHANGES)
        for name in ("accepted", "refused")
    )
    configuration.check_requests(
        read_parquet(spark, changes, schemas.CONFIG_CHANGES), accepted, rejected
    )
    register, rules = tables
    is_file_backed = isinstance(register, Table)
    audit_trail = (
        Audit.in_folder(spark, audit)
        if is_file_backed
        else Audit.in_database(spark, register.database)
    )
    configuration.apply_changes(register, rules, audit_trail, accepted.read())


def repair_kpi(
    spark: SparkSession, *, archive: str, kpi: str, since: datetime | None = None
) -> None:
    """Recompute incomplete one-minute KPI windows from the raw archive."""
    maintenance.repair_kpi_from_archive(
        read_archive(spark, archive), Table(spark, kpi, schemas.KPI), since
    )


def retention(
    spark: SparkSession,
    *,
    readings: str,
    minutes: str,
    keep_days: int = 7,
    now: datetime | None = None,
) -> None:
    """Replace old readings with one-minute means in a separate table. Only expired day partitions are rewritten."""
    readings_table = Table(spark, readings, schemas.CLEAN_READINGS)
    means_table = Table(spark, minutes, schemas.MINUTE_MEANS)
    maintenance.apply_retention(readings_table, means_table, keep_days, now)


def load(spark: SparkSession, *, parquet: str, table: str, kind: str) -> None:
    """Import existing data by appending plain Parquet files to a table. Missing columns are filled with null."""
    Table(spark, table, TABLE_SCHEMAS[kind]).append(
        read_parquet(spark, parquet, TABLE_SCHEMAS[kind])
    )


def compact(
    spark: SparkSession, *, table: str, kind: str, quiet_hours: float = 6.0
) -> None:
    """Compact small files in a table's closed day partitions. Safe to run while its stream is active."""
    Table(spark, table, TABLE_SCHEMAS[kind]).compact(quiet_hours * HOUR)


COMMANDS = (
    board,
    banner,
    label,
    publish,
    train,
    retrain,
    tune,
    backfill,
    init_config,
    apply_changes,
    repair_kpi,
    retention,
    load,
    compact,
    queries,
    query,
)
