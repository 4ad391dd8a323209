"""Domain constants: sensor definitions, score thresholds, and configuration table defaults."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Sensor:
    """Definition of a sensor type.

    Attributes:
        name: Value of the ``type_capteur`` column.
        channel: Last level of the device topic, also used as the column suffix in the machine register.
        unit: Unit of measurement.
        valid_range: Inclusive range of values accepted from the topic.
        physical_range: Range the machine can physically reach; the inertia model is clamped to it.
        set_point: Target value during normal operation.
        alpha: Smoothing factor: the fraction of the gap to the set-point closed per tick.
        bench_start: Initial value for a test-bench run.
        fault: Fault scenario that affects this sensor.
        fault_level: Value the readings converge to during that fault.
        fixed_limit: Raw value above which a conventional fixed-threshold alarm would trigger.
    """

    name: str
    channel: str
    unit: str
    valid_range: tuple[float, float]
    physical_range: tuple[float, float]
    set_point: float
    alpha: float
    bench_start: float
    fault: str
    fault_level: float
    fixed_limit: float


TEMPERATURE = Sensor(
    name="temperature",
    channel="temp",
    unit="°C",
    valid_range=(30.0, 150.0),
    physical_range=(31.0, 149.0),
    set_point=95.0,
    alpha=0.05,
    bench_start=90.0,
    fault="SURCHAUFFE",
    fault_level=145.0,
    fixed_limit=120.0,
)
VIBRATION = Sensor(
    name="vibration",
    channel="vib",
    unit="mm/s",
    valid_range=(0.0, 5.0),
    physical_range=(0.1, 4.9),
    set_point=1.2,
    alpha=0.2,
    bench_start=1.1,
    fault="USURE_MECANIQUE",
    fault_level=4.5,
    fixed_limit=3.0,
)
SENSORS = (TEMPERATURE, VIBRATION)

# Key columns for a time series (one sensor on one machine) and for a single reading.
SERIES_KEY = ("machine_id", "type_capteur")
READING_KEY = (*SERIES_KEY, "ts", "valeur")

# Column holding the predicted fault probability.
SCORE_COLUMN = "score_anomalie"

# Scenario labels for normal operation and for fault reports that specify no scenario.
NORMAL_SCENARIO = "NORMAL"
UNKNOWN_SCENARIO = "UNKNOWN"

# Root level of the device topic hierarchy.
TOPIC_ROOT = "plant"

# Sampling interval, allowed lateness, and device configuration refresh interval, in seconds.
TICK_SECONDS = 2
LATENESS_SECONDS = 30
CONFIG_REFRESH_SECONDS = 60

# Score thresholds: inclusive for drift (yellow) and alert (red), exclusive for classifying a reading as a fault.
DRIFT_THRESHOLD = 0.4
ALERT_THRESHOLD = 0.7
CLASSIFICATION_THRESHOLD = 0.5

# Alert severities as (minimum score, name, recommended operator action), most severe first.
SEVERITIES = (
    (0.95, "danger", "ARRÊT D'URGENCE - Vidange immédiate"),
    (0.85, "critique", "Intervention urgente - Réduire la charge"),
    (0.0, "avertissement", "Surveillance renforcée - Préparer inspection"),
)

# Machine types available on the configuration page, and the default machine used to seed a new register.
MACHINE_TYPES = ("pipe", "pump", "generic")
DEFAULT_MACHINE_TYPE = "pipe"
DEFAULT_MACHINE_ID = "pipe-101"

# Fault model input columns, in feature vector order.
LAG_COLUMNS = ("v_lag1", "v_lag2", "v_lag3", "v_lag4", "v_lag5")
SLOPE_COLUMNS = ("slope_1", "slope_3")
NUMERIC_FEATURES = ("valeur", *LAG_COLUMNS, *SLOPE_COLUMNS)
MODEL_FEATURES = (*NUMERIC_FEATURES, "sensor_idx")

# Random seed used throughout training.
SEED = 42
