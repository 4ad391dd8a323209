"""DuckDB reference SQL for the queries in :mod:`gaugeloom.plans.alerts`."""

from gaugeloom.plans.shared_sql import (
    CHANGES,
    GLOBAL_THRESHOLD,
    SCORE_SERIES,
    SCORES,
    UNIT,
    band,
    severity,
)

ALERT_BOARD = f"""
WITH {SCORES},
curves AS (
    SELECT type_capteur, list(score_anomalie ORDER BY ts, machine_id NULLS FIRST, score_anomalie) AS curve
    FROM scores WHERE ts > (SELECT max(ts) FROM scores) - INTERVAL 5 MINUTE GROUP BY 1)
SELECT type_capteur,
       len(list_filter(curve, lambda score, at_no: score >= 0.7 AND (at_no = 1 OR curve[at_no - 1] < 0.7)))
           AS alert_count,
       curve[-1] AS last_score, {band("curve[-1]")} AS band,
       (SELECT count(*) FILTER (enabled) FROM machine_config) AS active_machines
FROM curves ORDER BY 1
"""

CURRENT_ALERT = f"""
WITH {SCORES}
SELECT machine_id, type_capteur, ts, round(valeur::DOUBLE, 2) AS valeur, score_anomalie, upper(type_capteur) AS title,
       {UNIT} AS unite, {severity("score_anomalie")} AS niveau,
       CASE niveau WHEN 'danger' THEN 'ARRÊT D''URGENCE - Vidange immédiate'
                   WHEN 'critique' THEN 'Intervention urgente - Réduire la charge'
                   ELSE 'Surveillance renforcée - Préparer inspection' END AS advice
FROM scores WHERE ts IS NOT NULL AND score_anomalie >= 0.7
ORDER BY ts DESC, score_anomalie DESC, machine_id NULLS LAST, type_capteur, scores.valeur LIMIT 1
"""

ALERT_FEED = f"""
WITH {SCORES}, judged AS (SELECT *, {GLOBAL_THRESHOLD} AS seuil FROM scores)
SELECT ts, machine_id, type_capteur, valeur, score_anomalie, seuil, {severity("score_anomalie")} AS niveau
FROM judged WHERE score_anomalie >= seuil
"""

SPECIFIC_THRESHOLD_ALERTS = """
WITH sensors AS (SELECT DISTINCT machine_id, type_capteur FROM score_history WHERE machine_id IS NOT NULL),
winners AS (
    SELECT s.*,
           CASE WHEN r.id IS NULL THEN 'default'
                WHEN r.machine_id IS NOT NULL AND r.type_capteur IS NOT NULL THEN 'machine_sensor'
                WHEN r.machine_id IS NOT NULL THEN 'machine'
                WHEN r.type_capteur IS NOT NULL THEN 'sensor' ELSE 'global' END AS rule_scope,
           r.id AS rule_id, coalesce(r.seuil_anomalie, 0.7) AS seuil
    FROM sensors s
    LEFT JOIN alert_config r ON r.seuil_anomalie BETWEEN 0 AND 1
         AND coalesce(r.machine_id = s.machine_id, true) AND coalesce(r.type_capteur = s.type_capteur, true)
    QUALIFY row_number() OVER (
        PARTITION BY s.machine_id, s.type_capteur
        ORDER BY r.machine_id IS NULL, r.type_capteur IS NULL, r.updated_at DESC NULLS LAST, r.id DESC) = 1)
SELECT machine_id, type_capteur, rule_scope, rule_id, seuil, count(*) AS row_count,
       count(*) FILTER (score_anomalie >= seuil) AS alert_rows
FROM score_history JOIN winners USING (machine_id, type_capteur) GROUP BY 1, 2, 3, 4, 5
"""

M_OF_N_ALARM = f"""
WITH {SCORE_SERIES}
SELECT machine_id, type_capteur, seq_no, ts, score_anomalie, high_count::INT AS high_count,
       high_count >= 3 AS alerte_detectee
FROM score_series
"""

OPERATOR_STATES = f"""
WITH {SCORE_SERIES}
SELECT machine_id, type_capteur, seq_no, ts, score_anomalie, prev_score,
       CASE WHEN score_anomalie >= 0.7 AND prev_score >= 0.7 THEN 'persistent'
            WHEN score_anomalie >= 0.7 THEN 'confirmed'
            WHEN prev_score >= 0.7 THEN 'settled'
            WHEN score_anomalie >= 0.4 THEN 'drift' ELSE 'normal' END AS operator_state
FROM score_series
"""

ALERT_EPISODES = f"""
WITH {SCORE_SERIES},
islands AS (
    SELECT *, seq_no - row_number() OVER (PARTITION BY machine_id, type_capteur ORDER BY seq_no) AS island
    FROM numbered_scores WHERE score_anomalie >= 0.7),
stretches AS (
    SELECT machine_id, type_capteur, min(ts) AS started_at, max(ts) AS last_high_at, max(seq_no) + 1 AS seq_no,
           count(*) AS row_count, max(score_anomalie) AS peak_score
    FROM islands GROUP BY machine_id, type_capteur, island)
SELECT machine_id, type_capteur, started_at, last_high_at, ts AS cleared_at, row_count, peak_score,
       {severity("peak_score")} AS niveau
FROM stretches LEFT JOIN numbered_scores USING (machine_id, type_capteur, seq_no)
"""

TOP_RISK_MACHINES = f"""
WITH {SCORES},
week AS (
    SELECT *, lag(score_anomalie, 1, 0) OVER (PARTITION BY machine_id, type_capteur ORDER BY ts, score_anomalie)
              AS earlier
    FROM scores WHERE ts > (SELECT max(ts) FROM scores) - INTERVAL 7 DAY),
machines AS (
    SELECT machine_id, count(*) FILTER (score_anomalie >= 0.7 AND earlier < 0.7) AS alert_count,
           max(score_anomalie) AS peak_score
    FROM week GROUP BY 1)
SELECT machine_type,
       row_number() OVER (PARTITION BY machine_type ORDER BY alert_count DESC, peak_score DESC, machine_id)::INT
           AS risk_rank,
       machine_id, alert_count, peak_score
FROM machines JOIN machine_config USING (machine_id) WHERE enabled AND alert_count > 0 QUALIFY risk_rank <= 10
"""

STREAM_ALERT_EDGES = f"""
WITH {SCORE_SERIES}
SELECT machine_id, type_capteur, ts, score_anomalie, {severity("score_anomalie")} AS niveau
FROM score_series WHERE score_anomalie >= 0.7 AND coalesce(prev_score, 0) < 0.7
"""

STREAM_M_OF_N_ALARM = f"""
WITH {SCORE_SERIES}
SELECT machine_id, type_capteur, seq_no, ts, if(high_count >= 3, 'raised', 'cleared') AS transition
FROM score_series WHERE (high_count >= 3) <> (prev_count >= 3)
"""

STREAM_THRESHOLD_RELOAD = f"""
WITH {SCORES}, {CHANGES},
judged AS (
    SELECT ts, machine_id, type_capteur, score_anomalie,
           coalesce((SELECT last(c.seuil ORDER BY changed_at, change_id) FROM changes c
                     WHERE op = 'threshold' AND c.seuil BETWEEN 0 AND 1 AND changed_at <= date_trunc('minute', ts)),
                    {GLOBAL_THRESHOLD}) AS seuil
    FROM scores WHERE ts IS NOT NULL)
SELECT * FROM judged WHERE score_anomalie >= seuil
"""
