"""DuckDB SQL equivalents of the queries in :mod:`gaugeloom.plans.features`."""

from gaugeloom.plans.shared_sql import READINGS, VALID

_LAGS = ", ".join(
    f"lag(valeur, {offset}) OVER series AS v_lag{offset}" for offset in range(1, 6)
)
_FILLED_LAGS = ", ".join(
    f"lag(valeur, {offset}, valeur) OVER series AS v_lag{offset}"
    for offset in range(1, 6)
)
_SLOPES = "valeur - v_lag1 AS slope_1, (valeur - v_lag3) / 3 AS slope_3"

CLASS_BALANCE = """
SELECT label, count(*) AS record_count, (sum(count(*)) OVER ())::BIGINT AS total_count,
       100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM training_records GROUP BY label
"""

TRAINING_FEATURES = f"""
WITH finite AS (SELECT * REPLACE (if(isfinite(valeur), valeur, NULL) AS valeur) FROM training_records),
lagged AS (
    SELECT line_no, machine_id, type_capteur, ts_text, try_cast(label AS INT) AS label, valeur, {_LAGS}
    FROM finite WINDOW series AS (PARTITION BY machine_id, type_capteur ORDER BY ts_text NULLS FIRST, line_no))
SELECT *, {_SLOPES}, (type_capteur = 'vibration')::DOUBLE AS sensor_idx
FROM lagged WHERE COLUMNS(*) IS NOT NULL AND type_capteur IN ('temperature', 'vibration') AND label IN (0, 1)
"""

LOOKAHEAD_LABELS = """
SELECT line_no, label::INT AS label, (lead(label, 5) OVER series)::INT AS label_ahead,
       label = 0 AND coalesce(max(label) OVER (series ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), 0) = 1 AS before_fault
FROM training_records
WHERE machine_id IS NOT NULL AND type_capteur IS NOT NULL AND ts_text IS NOT NULL AND label IN (0, 1)
WINDOW series AS (PARTITION BY machine_id, type_capteur ORDER BY ts_text, line_no)
"""

INFERENCE_FEATURES = f"""
WITH {READINGS},
numbered AS MATERIALIZED (
    SELECT machine_id, type_capteur,
           row_number() OVER (PARTITION BY machine_id, type_capteur ORDER BY ts NULLS FIRST, valeur) AS seq_no, ts,
           valeur::DOUBLE AS valeur
    FROM readings),
lagged AS (
    SELECT *, {_FILLED_LAGS} FROM numbered WINDOW series AS (PARTITION BY machine_id, type_capteur ORDER BY seq_no))
SELECT *, {_SLOPES} FROM lagged
"""

STREAM_LAG_FEATURES = f"""
WITH {VALID},
widened AS (SELECT msg_id, machine_id, type_capteur, ts, valeur::DOUBLE AS valeur FROM valid),
lagged AS (
    SELECT *, {_FILLED_LAGS}
    FROM widened WINDOW series AS (PARTITION BY machine_id, type_capteur ORDER BY ts NULLS FIRST, msg_id))
SELECT *, {_SLOPES} FROM lagged
"""

MICROBATCH_FEATURE_SKEW = f"""
WITH {VALID},
widened AS (
    SELECT * REPLACE (valeur::DOUBLE AS valeur), unnest([1, 3]) AS lag_rows FROM timed WHERE machine_id IS NOT NULL),
slopes AS (
    SELECT type_capteur, lag_rows, (valeur - lag(valeur, lag_rows, valeur) OVER series) / lag_rows AS in_full,
           (valeur - lag(valeur, lag_rows, valeur) OVER batch) / lag_rows AS in_batch
    FROM widened
    WINDOW series AS (PARTITION BY lag_rows, machine_id, type_capteur ORDER BY ts, msg_id),
           batch AS (PARTITION BY lag_rows, machine_id, type_capteur, time_bucket(INTERVAL 2 SECOND, received_at)
                     ORDER BY ts, msg_id))
SELECT type_capteur, lag_rows, count(*) AS reading_count, count(*) FILTER (in_full <> in_batch) AS changed_count,
       avg(abs(in_full)) AS mean_abs_full, avg(abs(in_batch)) AS mean_abs_batch
FROM slopes GROUP BY 1, 2
"""
