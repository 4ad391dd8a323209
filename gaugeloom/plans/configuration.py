"""Queries on the machine registry, alert rules and configuration change requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom import schemas
from gaugeloom.domain import SERIES_KEY
from gaugeloom.jobs import configuration
from gaugeloom.operators import register, thresholds
from gaugeloom.sources.tables import Table, plant_table
from gaugeloom.sources.workspace import make_unique_path


def init_config_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed both configuration tables with any missing default rows and return their union."""
    machines = _copy_plant_table(spark, data_dir, "machine_config")
    rules = _copy_plant_table(spark, data_dir, "alert_config")
    configuration.initialise(machines, rules)
    machine_columns = ["machine_id", *register.TARGETS]
    machine_rows = machines.read().select(
        F.lit("machine_config").alias("config_table"), *machine_columns
    )
    rule_rows = rules.read().select(
        F.lit("alert_config").alias("config_table"), *SERIES_KEY, "seuil_anomalie"
    )
    return machine_rows.unionByName(rule_rows, allowMissingColumns=True)


def validate_config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change request's validation result, read back from the accepted and rejected tables."""
    accepted, rejected = (Table.fresh(spark, schemas.CHECKED_CHANGES) for _ in range(2))
    configuration.check_requests(_changes(spark, data_dir), accepted, rejected)
    return accepted.read().unionByName(rejected.read()).select("change_id", "verdict")


def apply_machine_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all add, toggle and delete requests and return the updated machine registry."""
    machines = _copy_plant_table(spark, data_dir, "machine_config")
    audit = configuration.Audit.in_folder(spark, make_unique_path(spark, "audit"))
    configuration.apply_requests(machines, audit, _changes(spark, data_dir))
    return machines.read()


def upsert_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk upsert the add requests and return the registry with each machine's outcome."""
    machines = _copy_plant_table(spark, data_dir, "machine_config")
    outcomes = configuration.import_machines(machines, _changes(spark, data_dir))
    return machines.read().join(outcomes, "machine_id")


def config_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of machine change outcomes, including requests whose machine was not found."""
    history = register.replay(
        plant_table(spark, data_dir, "machine_config"), _changes(spark, data_dir)
    )
    return register.outcomes(history).drop("op")


def set_global_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the global threshold change requests and return the updated alert rules."""
    rules = _copy_plant_table(spark, data_dir, "alert_config")
    configuration.set_threshold(rules, _changes(spark, data_dir))
    return rules.read()


def config_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered machine list and the global threshold for the configuration page."""
    threshold = thresholds.global_threshold(
        plant_table(spark, data_dir, "alert_config")
    )
    return register.overview(plant_table(spark, data_dir, "machine_config"), threshold)


def machine_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settling time of each sensor on the enabled machines."""
    return register.settling_times(plant_table(spark, data_dir, "machine_config"))


def readings_while_disabled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machines that sent readings while disabled or unregistered."""
    readings, machines = (
        plant_table(spark, data_dir, name)
        for name in ("reading_history", "machine_config")
    )
    return register.stray_readings(readings, machines, _changes(spark, data_dir))


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_table(spark, data_dir, "config_changes")


def _copy_plant_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    return Table.copy_of(plant_table(spark, data_dir, name), schemas.PLANT_TABLES[name])
