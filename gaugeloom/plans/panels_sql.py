"""DuckDB SQL equivalents of the queries in :mod:`gaugeloom.plans.panels`."""

from gaugeloom.plans.shared_sql import READING_SERIES, READINGS, SCORES, UNIT, band

SENSOR_PANEL_SERIES = f"""
WITH {READING_SERIES}
SELECT type_capteur, machine_id, seq_no AS point_no, ts, valeur, {UNIT} AS unite
FROM reading_series WHERE type_capteur IN ('temperature', 'vibration')
"""

SCORE_PANEL_DOWNSAMPLE = f"""
WITH {SCORES},
placed AS (
    SELECT *, epoch_us(ts) AS micros, min(epoch_us(ts)) OVER () AS origin, max(epoch_us(ts)) OVER () AS finish
    FROM scores WHERE machine_id IS NOT NULL AND ts IS NOT NULL),
sized AS (SELECT *, ((finish - origin) // 1000000000 + 1) * 1000000 AS width FROM placed)
SELECT machine_id, type_capteur, make_timestamp(origin + (micros - origin) // width * width) AS bucket_start,
       count(*) AS row_count, avg(score_anomalie) AS mean_score, max(score_anomalie) AS max_score,
       max(score_anomalie) >= 0.7 AS over_threshold
FROM sized GROUP BY 1, 2, 3
"""

SCORE_BAND_SHARES = f"""
WITH {SCORES}
SELECT machine_id, ts::DATE AS score_day, count(*) FILTER (score_anomalie < 0.4) AS green_count,
       count(*) FILTER (score_anomalie >= 0.4 AND score_anomalie < 0.7) AS yellow_count,
       count(*) FILTER (score_anomalie >= 0.7) AS red_count, red_count / count(*) AS red_share
FROM scores WHERE machine_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

LATEST_MACHINE_READINGS = f"""
WITH {READINGS},
latest AS (
    SELECT * FROM readings WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY machine_id, type_capteur ORDER BY ts DESC, valeur DESC) = 1),
reporting AS (SELECT machine_id FROM readings WHERE ts > (SELECT max(ts) FROM readings) - INTERVAL 5 MINUTE)
SELECT m.machine_id, enabled, t.valeur AS temperature, t.ts AS temperature_ts, v.valeur AS vibration,
       v.ts AS vibration_ts,
       enabled IS TRUE AND NOT EXISTS (SELECT 1 FROM reporting r WHERE r.machine_id = m.machine_id) AS silent
FROM machine_config m
LEFT JOIN latest t ON t.machine_id = m.machine_id AND t.type_capteur = 'temperature'
LEFT JOIN latest v ON v.machine_id = m.machine_id AND v.type_capteur = 'vibration'
"""

STREAM_RISK_GAUGE = f"""
WITH {SCORES}
SELECT machine_id, type_capteur, ts, valeur, score_anomalie, {band("score_anomalie")} AS band
FROM scores WHERE machine_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine_id, type_capteur ORDER BY ts DESC, score_anomalie DESC, valeur DESC) = 1
"""
