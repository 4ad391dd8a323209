"""Common table expressions shared by the DuckDB SQL queries. Timestamps are timezone-naive UTC."""

READINGS = (
    "readings AS (SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts) FROM reading_history)"
)

SCORES = "scores AS (SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts) FROM score_history)"

REPORTS = """reports AS (
    SELECT * REPLACE (started_at AT TIME ZONE 'UTC' AS started_at, ended_at AT TIME ZONE 'UTC' AS ended_at)
    FROM fault_reports)"""

CHANGES = "changes AS (SELECT * REPLACE (changed_at AT TIME ZONE 'UTC' AS changed_at) FROM config_changes)"

READING_SERIES = f"""{READINGS},
reading_series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY machine_id, type_capteur ORDER BY ts, valeur) AS seq_no
    FROM readings WHERE machine_id IS NOT NULL AND ts IS NOT NULL)"""

SCORE_SERIES = f"""{SCORES},
numbered_scores AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY machine_id, type_capteur ORDER BY ts, score_anomalie) AS seq_no
    FROM scores WHERE machine_id IS NOT NULL AND ts IS NOT NULL),
score_series AS (
    SELECT *, lag(score_anomalie) OVER series AS prev_score,
           count(*) FILTER (score_anomalie > 0.7) OVER (series ROWS 4 PRECEDING) AS high_count,
           count(*) FILTER (score_anomalie > 0.7) OVER (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS prev_count
    FROM numbered_scores WINDOW series AS (PARTITION BY machine_id, type_capteur ORDER BY seq_no))"""

DECODED = r"""texts AS (
    SELECT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at), try(decode(payload)) AS text
    FROM sensor_messages),
documents AS MATERIALIZED (SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM texts),
fields AS (SELECT *, json_extract_string(doc, '$.timestamp') AS time_text FROM documents),
decoded AS MATERIALIZED (
    SELECT msg_id, msg_key, payload, received_at,
           json_extract_string(doc, '$.machine_id') AS machine_id,
           CASE WHEN json_type(doc, '$.valeur') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(json_extract_string(doc, '$.valeur') AS FLOAT) END AS valeur,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(time_text AS TIMESTAMP)
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN try_cast(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
           json_extract_string(doc, '$.type_capteur') AS type_capteur
    FROM fields)"""

VALID = f"""{DECODED},
valid AS (
    SELECT * FROM decoded
    WHERE (type_capteur = 'temperature' AND valeur BETWEEN 30 AND 150)
       OR (type_capteur = 'vibration' AND valeur BETWEEN 0 AND 5)),
timed AS (SELECT * FROM valid WHERE ts IS NOT NULL)"""

GLOBAL_THRESHOLD = """coalesce((
    SELECT seuil_anomalie FROM alert_config
    WHERE machine_id IS NULL AND type_capteur IS NULL AND seuil_anomalie BETWEEN 0 AND 1
    ORDER BY updated_at DESC NULLS LAST, id DESC LIMIT 1), 0.7)"""

UNIT = "if(type_capteur = 'temperature', '°C', 'mm/s')"


def severity(score: str) -> str:
    """Return a SQL expression that maps a score to its alert severity."""
    return f"CASE WHEN {score} >= 0.95 THEN 'danger' WHEN {score} >= 0.85 THEN 'critique' ELSE 'avertissement' END"


def band(score: str) -> str:
    """Return a SQL expression that maps a score to its gauge colour band."""
    return f"CASE WHEN {score} < 0.4 THEN 'green' WHEN {score} < 0.7 THEN 'yellow' ELSE 'red' END"


def seconds(start: str, end: str) -> str:
    """Return a SQL expression for the seconds elapsed from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"
