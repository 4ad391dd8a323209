"""DuckDB reference SQL for the queries in :mod:`gaugeloom.plans.configuration`."""

from gaugeloom.plans.shared_sql import CHANGES, GLOBAL_THRESHOLD, READINGS

_MACHINES = """machines AS (
    SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at)
    FROM machine_config)"""

# Replay requests in order. The recursive CTE ``walk`` holds each machine's initial state and its state after each one.
_CHANGE_REPLAY = f"""{CHANGES}, {_MACHINES},
requests AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY changed_at, change_id) AS step
    FROM changes WHERE op IN ('add', 'toggle', 'delete') AND machine_id <> ''),
walk AS (
    SELECT machine_id, 0::BIGINT AS step, NULL::BIGINT AS change_id, '-infinity'::TIMESTAMP AS since,
           NULL::VARCHAR AS outcome, machine_type IS NOT NULL AS present, machine_type, enabled, target_temp,
           target_vib, alpha_temp, alpha_vib, created_at, updated_at
    FROM (SELECT DISTINCT machine_id FROM requests) FULL JOIN machines USING (machine_id)
    UNION ALL
    SELECT r.machine_id, r.step, r.change_id, r.changed_at,
           CASE WHEN op = 'add' THEN if(w.present, 'updated', 'inserted') WHEN NOT w.present THEN 'not_found'
                ELSE if(op = 'toggle', 'toggled', 'deleted') END AS did,
           did IN ('inserted', 'updated', 'toggled'),
           if(did = 'inserted', coalesce(r.machine_type, 'pipe'), w.machine_type),
           CASE WHEN op = 'add' THEN true WHEN did = 'toggled' THEN NOT w.enabled END,
           if(op = 'add', coalesce(r.target_temp, 95.0), w.target_temp),
           if(op = 'add', coalesce(r.target_vib, 1.2), w.target_vib),
           if(did = 'inserted', 0.05, w.alpha_temp), if(did = 'inserted', 0.2, w.alpha_vib),
           if(did = 'inserted', r.changed_at, w.created_at),
           if(did IN ('inserted', 'toggled'), r.changed_at, w.updated_at)
    FROM walk w JOIN requests r ON r.machine_id = w.machine_id AND r.step = w.step + 1)"""

APPLY_MACHINE_CHANGES = f"""
WITH RECURSIVE {_CHANGE_REPLAY}
SELECT machine_id, machine_type, enabled, target_temp, target_vib, alpha_temp, alpha_vib, created_at, updated_at
FROM walk QUALIFY step = max(step) OVER (PARTITION BY machine_id) AND present
"""

CONFIG_CHANGE_OUTCOMES = f"""
WITH RECURSIVE {_CHANGE_REPLAY} SELECT change_id, machine_id, outcome, enabled AS enabled_after FROM walk WHERE step > 0
"""

READINGS_WHILE_DISABLED = f"""
WITH RECURSIVE {_CHANGE_REPLAY}, {READINGS},
states AS (
    SELECT machine_id, since,
           CASE WHEN NOT present THEN 'absent' WHEN enabled THEN 'enabled' ELSE 'disabled' END AS state,
           lead(since, 1, 'infinity'::TIMESTAMP) OVER (PARTITION BY machine_id ORDER BY step) AS until
    FROM walk)
SELECT r.machine_id, coalesce(s.state, 'absent') AS machine_state, count(*) AS reading_count, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM (SELECT *, ts - INTERVAL 60 SECOND AS earlier FROM readings WHERE machine_id IS NOT NULL AND ts IS NOT NULL) r
LEFT JOIN states s ON s.machine_id = r.machine_id AND ts >= s.since AND ts < s.until
LEFT JOIN states e ON e.machine_id = r.machine_id AND earlier >= e.since AND earlier < e.until
WHERE s.state IS DISTINCT FROM 'enabled' AND e.state IS DISTINCT FROM 'enabled' GROUP BY 1, 2
"""

UPSERT_MACHINES = f"""
WITH {CHANGES}, {_MACHINES},
adds AS (
    SELECT machine_id, first(coalesce(machine_type, 'pipe') ORDER BY changed_at, change_id) AS new_type,
           last(coalesce(target_temp, 95.0) ORDER BY changed_at, change_id) AS new_temp,
           last(coalesce(target_vib, 1.2) ORDER BY changed_at, change_id) AS new_vib, min(changed_at) AS first_at
    FROM changes WHERE op = 'add' AND machine_id <> '' GROUP BY 1),
merged AS (
    SELECT *, machine_type IS NULL AS is_new, first_at IS NULL AS is_kept
    FROM machines FULL JOIN adds USING (machine_id))
SELECT machine_id, if(is_new, new_type, machine_type) AS machine_type, if(is_kept, enabled, true) AS enabled,
       if(is_kept, target_temp, new_temp) AS target_temp, if(is_kept, target_vib, new_vib) AS target_vib,
       if(is_new, 0.05, alpha_temp) AS alpha_temp, if(is_new, 0.2, alpha_vib) AS alpha_vib,
       if(is_new, first_at, created_at) AS created_at, if(is_new, first_at, updated_at) AS updated_at,
       CASE WHEN is_new THEN 'inserted' WHEN is_kept THEN 'kept' ELSE 'updated' END AS outcome
FROM merged
"""

INIT_CONFIG_TABLES = """
SELECT 'machine_config' AS config_table, machine_id, target_temp, target_vib, NULL::VARCHAR AS type_capteur,
       NULL::DOUBLE AS seuil_anomalie
FROM machine_config
UNION ALL SELECT 'alert_config', machine_id, NULL, NULL, type_capteur, seuil_anomalie FROM alert_config
UNION ALL SELECT 'machine_config', 'pipe-101', 95.0, 1.2, NULL, NULL
          FROM machine_config HAVING count(*) FILTER (machine_id = 'pipe-101') = 0
UNION ALL SELECT 'alert_config', NULL, NULL, NULL, NULL, 0.7
          FROM alert_config HAVING count(*) FILTER (coalesce(machine_id, type_capteur) IS NULL) = 0
"""

VALIDATE_CONFIG_CHANGES = r"""
SELECT change_id,
       CASE WHEN op NOT IN ('add', 'toggle', 'delete', 'threshold') THEN 'unknown_op'
            WHEN op = 'threshold' AND (seuil IS NULL OR seuil NOT BETWEEN 0 AND 1) THEN 'bad_threshold'
            WHEN op <> 'threshold' AND regexp_full_match(coalesce(machine_id, ''), '[ \t\r\n]*') THEN 'empty_id'
            WHEN op = 'add' AND machine_type NOT IN ('pipe', 'pump', 'generic') THEN 'bad_type'
            WHEN op = 'add' AND target_temp NOT BETWEEN 30 AND 150 THEN 'bad_target_temp'
            WHEN op = 'add' AND target_vib NOT BETWEEN 0 AND 5 THEN 'bad_target_vib'
            ELSE 'ok' END AS verdict
FROM config_changes
"""

SET_GLOBAL_THRESHOLD = f"""
WITH {CHANGES},
winner AS (
    SELECT seuil, changed_at FROM changes WHERE op = 'threshold' AND seuil BETWEEN 0 AND 1
    ORDER BY changed_at DESC, change_id DESC LIMIT 1)
SELECT id, machine_id, type_capteur, coalesce(seuil, seuil_anomalie) AS seuil_anomalie,
       coalesce(changed_at, updated_at AT TIME ZONE 'UTC') AS updated_at
FROM alert_config LEFT JOIN winner ON coalesce(machine_id, type_capteur) IS NULL
"""

CONFIG_OVERVIEW = f"""
SELECT machine_id, row_number() OVER (ORDER BY machine_id) AS list_no, * EXCLUDE (machine_id, created_at, updated_at),
       {GLOBAL_THRESHOLD} AS seuil
FROM machine_config
"""

MACHINE_SETTLING_TIMES = """
WITH sensors AS (
    SELECT machine_id, unnest(['temperature', 'vibration']) AS type_capteur,
           unnest([target_temp, target_vib]) AS target, unnest([alpha_temp, alpha_vib]) AS alpha
    FROM machine_config WHERE enabled)
SELECT *, CASE WHEN alpha > 0 AND alpha < 1 THEN ln(0.05) / ln(1 - alpha) WHEN alpha = 1 THEN 0 END AS settling_steps,
       2 * settling_steps AS settling_seconds
FROM sensors
"""
