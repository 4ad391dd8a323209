"""DuckDB SQL equivalents of the model-independent parts of the queries in :mod:`gaugeloom.plans.models`."""

from gaugeloom.plans.ingest_sql import STREAM_BRIDGE_MESSAGES, STREAM_CLEAN_READINGS
from gaugeloom.plans.kpi_sql import STREAM_MINUTE_KPI
from gaugeloom.plans.shared_sql import GLOBAL_THRESHOLD, READINGS, REPORTS, SCORES

RETRAINING_ROWS = f"""
WITH {READINGS}, {REPORTS},
week AS (
    SELECT DISTINCT machine_id, type_capteur, ts, valeur FROM readings
    WHERE machine_id IS NOT NULL AND ts > (SELECT max(ts) FROM readings) - INTERVAL 7 DAY)
SELECT *, (EXISTS (FROM reports r WHERE r.machine_id = week.machine_id AND ts >= started_at AND ts < ended_at))::INT
          AS label
FROM week QUALIFY row_number() OVER (PARTITION BY machine_id, type_capteur ORDER BY ts, valeur) > 5
"""

UNSCORED_READINGS = f"""
WITH {READINGS}, {SCORES}
SELECT machine_id, type_capteur, ts, valeur FROM readings WHERE machine_id IS NOT NULL AND ts IS NOT NULL
EXCEPT SELECT machine_id, type_capteur, ts, valeur FROM scores
"""

# The CTE shadows the ``sensor_messages`` table, so the nested queries read the bridge's output.
TRACED_READINGS = f"""
WITH sensor_messages AS (SELECT *, 0 AS msg_id, encode(message) AS payload FROM ({STREAM_BRIDGE_MESSAGES}))
SELECT machine_id, type_capteur, clean.ts, clean.valeur, count(*) AS clean_copies, count(*) AS scored_copies,
       kpi.valeur AS minute_mean
FROM ({STREAM_CLEAN_READINGS}) clean
LEFT JOIN ({STREAM_MINUTE_KPI}) kpi ON type_kpi = type_capteur AND kpi.ts = date_trunc('minute', clean.ts)
GROUP BY ALL
"""

SERVICE_SUMMARY = f"""
WITH stored AS (
    SELECT unnest(['clean', 'scores']) AS sink, type_capteur, ts, valeur FROM ({STREAM_CLEAN_READINGS})
    UNION ALL SELECT 'kpi', type_kpi, ts, valeur FROM ({STREAM_MINUTE_KPI}))
SELECT sink, type_capteur, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts, avg(valeur) AS mean_valeur,
       {GLOBAL_THRESHOLD} AS seuil
FROM stored GROUP BY 1, 2
"""
