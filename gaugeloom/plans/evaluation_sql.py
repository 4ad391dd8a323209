"""DuckDB SQL equivalents of the queries in :mod:`gaugeloom.plans.evaluation`."""

from gaugeloom.plans.shared_sql import REPORTS, SCORE_SERIES, SCORES, seconds

LABELLED_SCORES = f"""{SCORE_SERIES}, {REPORTS},
marked AS MATERIALIZED (
    SELECT s.*, report_id, report_id IS NOT NULL AS faulty, started_at,
           if(report_id IS NULL, 'NORMAL', coalesce(scenario, 'UNKNOWN')) AS regime
    FROM score_series s LEFT JOIN reports f ON f.machine_id = s.machine_id AND ts >= started_at AND ts < ended_at
    QUALIFY row_number() OVER (PARTITION BY s.machine_id, type_capteur, seq_no ORDER BY started_at, report_id) = 1)"""

SCORE_AUC = f"""
WITH {LABELLED_SCORES},
twice AS (SELECT unnest([type_capteur, 'all']) AS type_capteur, score_anomalie, faulty FROM marked),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY type_capteur ORDER BY score_anomalie)
              + (count(*) OVER (PARTITION BY type_capteur, score_anomalie) - 1) / 2 AS mid_rank
    FROM twice)
SELECT type_capteur, count(*) FILTER (faulty) AS faulty_count, count(*) FILTER (NOT faulty) AS normal_count,
       (sum(mid_rank) FILTER (faulty) - faulty_count * (faulty_count + 1) / 2)
           / nullif(faulty_count * normal_count, 0) AS auc
FROM ranked GROUP BY 1
"""

CONFUSION_BY_THRESHOLD = f"""
WITH {LABELLED_SCORES},
cells AS (
    SELECT pct::INT AS threshold_pct, count(*) FILTER (score_anomalie >= pct / 100 AND faulty) AS tp,
           count(*) FILTER (score_anomalie >= pct / 100 AND NOT faulty) AS fp,
           count(*) FILTER (score_anomalie < pct / 100 AND faulty) AS fn,
           count(*) FILTER (score_anomalie < pct / 100 AND NOT faulty) AS tn
    FROM range(0, 101, 5) thresholds(pct) LEFT JOIN marked ON true GROUP BY pct)
SELECT *, tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate,
       fp / nullif(fp + tn, 0) AS false_positive_rate
FROM cells
"""

SCORE_BY_REGIME = f"""
WITH {LABELLED_SCORES}
SELECT regime, type_capteur, count(*) AS row_count, avg(score_anomalie) AS mean_score, max(score_anomalie) AS max_score,
       avg((score_anomalie >= 0.7)::INT) AS alert_share
FROM marked GROUP BY 1, 2
"""

SCORE_DRIFT = f"""
WITH {LABELLED_SCORES},
normal AS (SELECT *, ts::DATE AS score_day FROM marked WHERE NOT faulty),
baselines AS (
    SELECT type_capteur, avg(score_anomalie) AS baseline FROM normal
    WHERE score_day < (SELECT min(score_day) FROM normal) + 3 GROUP BY 1),
daily AS (
    SELECT machine_id, type_capteur, score_day, count(*) AS row_count, avg(score_anomalie) AS mean_score
    FROM normal GROUP BY 1, 2, 3)
SELECT daily.*, baseline, mean_score / nullif(baseline, 0) AS ratio, round(mean_score, 9) >= 0.15 AS drifted
FROM daily LEFT JOIN baselines USING (type_capteur)
"""

ONSET_SCORE_PROFILE = f"""
WITH {LABELLED_SCORES}
SELECT regime AS scenario, type_capteur, 2 * floor({seconds("started_at", "ts")} / 2)::BIGINT AS seconds_since_onset,
       count(*) AS row_count, count(DISTINCT report_id) AS report_count, avg(score_anomalie) AS mean_score
FROM marked WHERE faulty GROUP BY 1, 2, 3
"""

ALERT_LEAD_TIME = f"""
WITH {SCORES}, {REPORTS}
SELECT report_id, scenario, min(ts) FILTER (score_anomalie >= 0.7) AS first_alert_at,
       min(ts) FILTER (valeur > if(scenario = 'SURCHAUFFE', 120, 3)) AS first_limit_at,
       {seconds("started_at", "first_alert_at")} AS delay_seconds,
       {seconds("first_alert_at", "first_limit_at")} AS lead_seconds
FROM reports f
LEFT JOIN scores s ON s.machine_id = f.machine_id AND ts >= started_at AND ts < ended_at
     AND type_capteur = if(scenario = 'SURCHAUFFE', 'temperature', 'vibration')
WHERE f.machine_id IS NOT NULL AND started_at < ended_at AND scenario IN ('SURCHAUFFE', 'USURE_MECANIQUE')
GROUP BY report_id, scenario, started_at
"""

M_OF_N_TRADEOFF = f"""
WITH {LABELLED_SCORES},
alarm_on AS (SELECT *, unnest(range(1, high_count + 1)) AS m FROM marked),
alarms AS (
    SELECT m, count(*) AS raised, count(*) FILTER (NOT faulty) AS raised_in_vain
    FROM alarm_on WHERE prev_count < m GROUP BY m),
delays AS (
    SELECT m, min({seconds("f.started_at", "ts")}) AS delay
    FROM reports f JOIN alarm_on a ON a.machine_id = f.machine_id AND ts >= f.started_at AND ts < f.ended_at
    GROUP BY m, f.report_id)
SELECT m::INT AS m, coalesce(raised, 0) AS alarm_count, coalesce(raised_in_vain, 0) AS false_alarm_count,
       count(delay) AS detected_reports, avg(delay) AS mean_delay_seconds
FROM range(1, 6) rules(m) LEFT JOIN alarms USING (m) LEFT JOIN delays USING (m) GROUP BY 1, 2, 3
"""
