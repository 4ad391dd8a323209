"""DuckDB SQL equivalents of the queries in :mod:`gaugeloom.plans.signals`."""

from gaugeloom.plans.shared_sql import READING_SERIES, READINGS, REPORTS

LAG_CORRELATION = f"""
WITH {READING_SERIES},
spread AS (SELECT machine_id, type_capteur, seq_no, valeur::DOUBLE AS later, unnest([1, 2, 3, 4, 5, 6]) AS lag_rows
           FROM reading_series),
pairs AS (
    SELECT *, lag(later, lag_rows) OVER (PARTITION BY machine_id, type_capteur, lag_rows ORDER BY seq_no) AS earlier
    FROM spread)
SELECT machine_id, type_capteur, lag_rows, count(*) AS pair_count,
       if(count(DISTINCT later) > 1 AND count(DISTINCT earlier) > 1, corr(later, earlier), NULL) AS correlation
FROM pairs WHERE earlier IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 30
"""

SPECTRAL_FEATURES = f"""
WITH {READING_SERIES},
terms AS (
    SELECT machine_id, (seq_no - 1) // 32 + 1 AS block_no, ts, valeur::DOUBLE AS x, (seq_no - 1) % 32 AS n,
           unnest(range(1, 17)) AS k
    FROM reading_series WHERE type_capteur = 'vibration'),
powers AS (
    SELECT machine_id, block_no, k, min(ts) AS first_ts, max(ts) AS last_ts,
           (sum(x * cos(2 * pi() * k * n / 32)) ** 2 + sum(x * sin(2 * pi() * k * n / 32)) ** 2) / 32 AS power
    FROM terms GROUP BY 1, 2, 3 HAVING count(*) = 32)
SELECT machine_id, block_no, first_ts, last_ts, sum(power) FILTER (k <= 4) AS low_power,
       sum(power) FILTER (k BETWEEN 5 AND 10) AS mid_power, sum(power) FILTER (k >= 11) AS high_power
FROM powers GROUP BY 1, 2, 3, 4
"""

INPUT_SHIFT = f"""
WITH {READINGS},
stored AS (
    SELECT type_capteur, ts::DATE AS reading_day, round(valeur::DOUBLE * 100) AS x, count(*) AS in_day, 0 AS in_training
    FROM readings WHERE ts IS NOT NULL GROUP BY 1, 2, 3),
trained AS (
    SELECT type_capteur, round(valeur * 100) AS x, count(*) AS n
    FROM training_records WHERE isfinite(valeur) GROUP BY 1, 2),
pooled AS (
    SELECT * FROM stored
    UNION ALL
    SELECT type_capteur, reading_day, x, 0, n
    FROM trained JOIN (SELECT DISTINCT type_capteur, reading_day FROM stored) USING (type_capteur)),
shares AS (
    SELECT *, sum(in_day) OVER (days ORDER BY x) / sum(in_day) OVER days
              - sum(in_training) OVER (days ORDER BY x) / nullif(sum(in_training) OVER days, 0) AS difference
    FROM pooled WINDOW days AS (PARTITION BY type_capteur, reading_day))
SELECT type_capteur, reading_day, sum(in_day)::BIGINT AS reading_count, sum(in_training)::BIGINT AS training_count,
       max(abs(difference)) AS ks_distance
FROM shares GROUP BY 1, 2
"""

FIT_SERIES_INERTIA = f"""
WITH {READINGS}, {REPORTS},
levels AS (
    SELECT machine_id, type_capteur, ts, max(valeur)::DOUBLE AS height FROM readings r
    WHERE NOT EXISTS (SELECT 1 FROM reports f WHERE f.machine_id = r.machine_id AND ts >= started_at AND ts < ended_at)
    GROUP BY 1, 2, 3)
SELECT a.machine_id, a.type_capteur, count(*) AS pair_count,
       if(count(DISTINCT a.height) > 1, 1 - regr_slope(b.height, a.height), NULL) AS alpha,
       if(alpha > 0.001, regr_intercept(b.height, a.height) / alpha, NULL) AS target
FROM levels a
JOIN levels b ON b.machine_id = a.machine_id AND b.type_capteur = a.type_capteur AND b.ts = a.ts + INTERVAL 2 SECOND
GROUP BY 1, 2 HAVING count(*) >= 30
"""
