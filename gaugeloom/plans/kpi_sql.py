"""DuckDB SQL equivalents of the queries in :mod:`gaugeloom.plans.kpi`."""

from gaugeloom.plans.shared_sql import READINGS, UNIT, VALID

HISTORY_MINUTE_KPI = f"""
WITH {READINGS}
SELECT date_trunc('minute', ts) AS ts, type_capteur AS type_kpi, avg(valeur) AS valeur, {UNIT} AS unite,
       count(*) AS reading_count
FROM readings WHERE ts IS NOT NULL GROUP BY 1, 2
"""

STREAM_MINUTE_KPI = f"""
WITH {VALID}
SELECT date_trunc('minute', ts) AS ts, type_capteur AS type_kpi, avg(valeur) AS valeur, {UNIT} AS unite
FROM timed WHERE date_trunc('minute', ts) + INTERVAL 90 SECOND <= (SELECT max(ts) FROM timed) GROUP BY 1, 2
"""

STREAM_SLIDING_KPI = f"""
WITH {VALID},
spread AS (
    SELECT type_capteur, valeur, time_bucket(INTERVAL 15 SECOND, ts) - to_seconds(unnest([0, 15, 30, 45])) AS opens
    FROM timed)
SELECT opens AS ts, type_capteur AS type_kpi, avg(valeur) AS valeur, count(*) AS reading_count
FROM spread WHERE opens + INTERVAL 90 SECOND <= (SELECT max(ts) FROM timed) GROUP BY 1, 2
"""

STREAM_MACHINE_KPI = f"""
WITH {VALID}
SELECT machine_id, type_capteur, date_trunc('minute', ts) AS ts, count(*) AS reading_count,
       avg(valeur) AS mean_valeur, min(valeur) AS min_valeur, max(valeur) AS max_valeur
FROM timed WHERE machine_id IS NOT NULL GROUP BY 1, 2, 3
"""

KPI_LATE_REPAIR = f"""
WITH {VALID}, judged AS (SELECT *, received_at <= ts + INTERVAL 30 SECOND AS prompt FROM timed)
SELECT date_trunc('minute', ts) AS ts, type_capteur AS type_kpi, avg(valeur) AS valeur, count(*) AS reading_count,
       avg(valeur) FILTER (prompt) AS old_valeur,
       CASE WHEN bool_and(prompt) THEN 'kept' WHEN bool_or(prompt) THEN 'updated' ELSE 'inserted' END AS outcome
FROM judged GROUP BY 1, 2
"""

TRAILING_MINUTE_MEAN = f"""
WITH {READINGS}
SELECT DISTINCT ON (machine_id, type_capteur, ts)
       machine_id, type_capteur, ts, count(*) OVER last_minute AS reading_count,
       avg(valeur) OVER last_minute AS mean_valeur
FROM readings WHERE machine_id IS NOT NULL AND ts IS NOT NULL
WINDOW last_minute AS (PARTITION BY machine_id, type_capteur ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING)
"""
