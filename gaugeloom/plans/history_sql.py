"""DuckDB SQL equivalents of the queries in :mod:`gaugeloom.plans.history`."""

from gaugeloom.plans.shared_sql import READING_SERIES, READINGS, SCORES, seconds

RETENTION_DOWNSAMPLE = f"""
WITH {READINGS},
aged AS (SELECT *, coalesce(ts < date_trunc('minute', max(ts) OVER () - INTERVAL 7 DAY), false) AS old FROM readings)
SELECT 'raw' AS tier, machine_id, type_capteur, ts, valeur::DOUBLE AS valeur, 1::BIGINT AS reading_count
FROM aged WHERE NOT old
UNION ALL
SELECT 'minute', machine_id, type_capteur, date_trunc('minute', ts), avg(valeur), count(*)
FROM aged WHERE old GROUP BY ALL
"""

COMPACT_SCORE_HISTORY = f"""
WITH {SCORES}
SELECT machine_id, type_capteur, ts, valeur, last(prediction ORDER BY score_anomalie, prediction) AS prediction,
       max(score_anomalie) AS score_anomalie, count(*) AS copies
FROM scores WHERE machine_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3, 4
"""

RECONCILE_STORED_TABLES = f"""
WITH {READINGS}, {SCORES},
stored AS (SELECT DISTINCT machine_id, type_capteur, ts, valeur, true AS is_stored FROM readings),
scored AS (SELECT DISTINCT machine_id, type_capteur, ts, valeur, true AS is_scored FROM scores)
SELECT machine_id, type_capteur, ts::DATE AS reading_day, count(*) FILTER (is_stored AND is_scored) AS "matched",
       count(*) FILTER (is_scored IS NULL) AS unscored, count(*) FILTER (is_stored IS NULL) AS orphaned
FROM stored FULL JOIN scored USING (machine_id, type_capteur, ts, valeur)
WHERE machine_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3 HAVING unscored + orphaned > 0
"""

REPORTING_GAPS = f"""
WITH {READING_SERIES},
steps AS (
    SELECT machine_id, type_capteur, lag(ts) OVER (PARTITION BY machine_id, type_capteur ORDER BY ts) AS gap_start,
           ts AS gap_end
    FROM reading_series)
SELECT *, {seconds("gap_start", "gap_end")} AS gap_seconds, ceil(gap_seconds / 2)::BIGINT - 1 AS missed_readings
FROM steps WHERE gap_seconds > 10
"""

SMOOTHED_READINGS = f"""
WITH RECURSIVE {READING_SERIES},
steps AS MATERIALIZED (
    SELECT machine_id, type_capteur, seq_no, ts, valeur, type_capteur = 'temperature' AS warm,
           if(warm, alpha_temp, alpha_vib) AS own, if(own > 0 AND own <= 1, own, if(warm, 0.05, 0.2)) AS alpha,
           if(warm, 31, 0.1)::DOUBLE AS low, if(warm, 149, 4.9)::DOUBLE AS high
    FROM reading_series LEFT JOIN machine_config USING (machine_id)),
walk AS (
    SELECT machine_id, type_capteur, seq_no, ts, valeur, greatest(low, least(high, valeur::DOUBLE)) AS smoothed
    FROM steps WHERE seq_no = 1
    UNION ALL
    SELECT s.machine_id, s.type_capteur, s.seq_no, s.ts, s.valeur,
           greatest(low, least(high, w.smoothed * (1 - alpha) + s.valeur * alpha))
    FROM walk w
    JOIN steps s ON s.machine_id = w.machine_id AND s.type_capteur = w.type_capteur AND s.seq_no = w.seq_no + 1)
SELECT * FROM walk
"""
