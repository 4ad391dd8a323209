"""Explicit schemas for the tables that the library reads and writes. Schemas are never inferred."""

from dataclasses import dataclass

from gaugeloom.domain import NUMERIC_FEATURES, SERIES_KEY


@dataclass(frozen=True)
class TableSpec:
    """Schema, primary key and partitioning of a table.

    Attributes:
        ddl: Column definitions, as comma-separated ``name type`` pairs.
        key: Optional primary key columns. A new row replaces an existing row with the same key.
        day_of: Optional timestamp column used to partition the table by UTC day.
    """

    ddl: str
    key: tuple[str, ...] = ()
    day_of: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        """Column names, in schema order."""
        return list(self.types)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.types.items()
        ]


# Topics
DEVICE_PUBLISHES = TableSpec("topic string, payload binary, received_at timestamp")
SENSOR_MESSAGES = TableSpec(
    "msg_id bigint, msg_key string, payload binary, received_at timestamp"
)
OUTGOING_MESSAGES = TableSpec("key binary, value binary, timestamp timestamp")
ARCHIVE = TableSpec(
    "msg_id bigint, archive_day date, msg_key string, payload binary, received_at timestamp, reading_day date"
)
QUARANTINE = TableSpec("msg_id bigint, reason string, dropped boolean, payload binary")

# Readings
READINGS = TableSpec(
    "machine_id string, valeur float, ts timestamp, type_capteur string", day_of="ts"
)
CLEAN_READINGS = TableSpec(f"msg_id bigint, {READINGS.ddl}", day_of="ts")
MERGED_READINGS = TableSpec(f"{READINGS.ddl}, origin string", day_of="ts")
ENABLED_READINGS = TableSpec(
    f"{CLEAN_READINGS.ddl}, machine_type string, target double", day_of="ts"
)
MINUTE_MEANS = TableSpec(
    "machine_id string, type_capteur string, ts timestamp, valeur double, reading_count bigint",
    day_of="ts",
)
LAG_FEATURES = TableSpec(
    "msg_id bigint, machine_id string, type_capteur string, ts timestamp, "
    + ", ".join(f"{name} double" for name in NUMERIC_FEATURES),
    day_of="ts",
)

# KPIs
KPI = TableSpec(
    "ts timestamp, type_kpi string, valeur double, unite string, reading_count bigint",
    key=("ts", "type_kpi"),
    day_of="ts",
)
MACHINE_KPI = TableSpec(
    "machine_id string, type_capteur string, ts timestamp, reading_count bigint, "
    "mean_valeur double, min_valeur float, max_valeur float",
    key=(*SERIES_KEY, "ts"),
    day_of="ts",
)
ACTIVE_MACHINES = TableSpec(
    "hour_start timestamp, reading_count bigint, machine_count bigint",
    key=("hour_start",),
    day_of="hour_start",
)

# Scores and alerts
SCORES = TableSpec(
    "ts timestamp, machine_id string, type_capteur string, valeur float, prediction double, score_anomalie double",
    day_of="ts",
)
PREDICTIONS = TableSpec(f"msg_id bigint, {SCORES.ddl}, model_version int", day_of="ts")
COMPACT_SCORES = TableSpec(
    "machine_id string, type_capteur string, ts timestamp, valeur float, "
    "prediction double, score_anomalie double, copies bigint",
    day_of="ts",
)
GAUGES = TableSpec(
    "machine_id string, type_capteur string, ts timestamp, valeur float, score_anomalie double, band string",
    key=SERIES_KEY,
)
ALERTS = TableSpec(
    "ts timestamp, machine_id string, type_capteur string, score_anomalie double, seuil double",
    day_of="ts",
)
ALERT_NOTICES = TableSpec(
    "machine_id string, type_capteur string, ts timestamp, score_anomalie double, niveau string",
    day_of="ts",
)
ALARM_TRANSITIONS = TableSpec(
    "machine_id string, type_capteur string, seq_no bigint, ts timestamp, transition string",
    day_of="ts",
)

# Labels
FAULT_REPORTS = TableSpec(
    "report_id bigint, machine_id string, scenario string, started_at timestamp, ended_at timestamp, note string"
)
TRAINING_RECORDS = TableSpec(
    "line_no bigint, machine_id string, valeur double, ts_text string, type_capteur string, label bigint"
)
SCENARIO_TICKS = TableSpec(
    "tick_id bigint, machine_id string, ts timestamp, scenario string, noise_temp double, noise_vib double"
)

# Configuration
MACHINE_CONFIG = TableSpec(
    "machine_id string, machine_type string, enabled boolean, target_temp double, target_vib double, "
    "alpha_temp double, alpha_vib double, created_at timestamp, updated_at timestamp",
    key=("machine_id",),
)
ALERT_CONFIG = TableSpec(
    "id bigint, machine_id string, type_capteur string, seuil_anomalie double, updated_at timestamp",
    key=("id",),
)
CONFIG_CHANGES = TableSpec(
    "change_id bigint, changed_at timestamp, op string, machine_id string, machine_type string, "
    "target_temp double, target_vib double, seuil double"
)
CHECKED_CHANGES = TableSpec(f"{CONFIG_CHANGES.ddl}, verdict string")
CHANGE_AUDIT = TableSpec(
    f"{CONFIG_CHANGES.ddl}, outcome string, enabled_after boolean", key=("change_id",)
)

# Tables in a plant data directory, each stored as ``<name>.parquet``.
PLANT_TABLES = {
    "device_publishes": DEVICE_PUBLISHES,
    "sensor_messages": SENSOR_MESSAGES,
    "reading_history": READINGS,
    "score_history": SCORES,
    "fault_reports": FAULT_REPORTS,
    "training_records": TRAINING_RECORDS,
    "scenario_ticks": SCENARIO_TICKS,
    "machine_config": MACHINE_CONFIG,
    "alert_config": ALERT_CONFIG,
    "config_changes": CONFIG_CHANGES,
}
