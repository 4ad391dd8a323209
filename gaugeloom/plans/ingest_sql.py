"""DuckDB SQL equivalents of the queries in :mod:`gaugeloom.plans.ingest`."""

from gaugeloom.plans.shared_sql import DECODED, READINGS, VALID, seconds

_PUBLISHES = """publishes AS MATERIALIZED (
    SELECT topic, received_at AT TIME ZONE 'UTC' AS received_at, string_split(topic, '/') AS levels,
           len(levels) = 3 AND levels[1] = 'plant' AND levels[3] IN ('temp', 'vib') AS subscribed,
           try(decode(payload)) AS text, CASE WHEN json_valid(text) THEN text END AS doc
    FROM device_publishes)"""

STREAM_BRIDGE_MESSAGES = f"""
WITH {_PUBLISHES}
SELECT levels[2] AS msg_key, levels[3] AS channel, received_at, doc AS message
FROM publishes WHERE subscribed AND doc IS NOT NULL
"""

TOPIC_ROUTING_AUDIT = f"""
WITH {_PUBLISHES}
SELECT received_at::DATE AS received_day,
       CASE WHEN topic IN ('plant/temp', 'plant/vib') THEN 'legacy_topic'
            WHEN NOT subscribed THEN 'other_topic'
            WHEN doc IS NULL THEN 'bad_payload'
            WHEN json_type(doc, '$.machine_id') = 'VARCHAR'
                 AND json_extract_string(doc, '$.machine_id') = levels[2]
                 AND json_extract_string(doc, '$.type_capteur') = if(levels[3] = 'temp', 'temperature', 'vibration')
            THEN 'consistent' ELSE 'mismatch' END AS outcome,
       count(*) AS publish_count, count(DISTINCT topic) AS topic_count
FROM publishes GROUP BY ALL
"""

STREAM_DEBUG_DECODE = (
    f"WITH {DECODED} SELECT msg_id, machine_id, valeur, ts, type_capteur FROM decoded"
)

STREAM_CLEAN_READINGS = (
    f"WITH {VALID} SELECT msg_id, machine_id, valeur, ts, type_capteur FROM valid"
)

STREAM_RAW_ARCHIVE = """
SELECT msg_id, (received_at AT TIME ZONE 'UTC')::DATE AS archive_day, msg_key, payload,
       received_at AT TIME ZONE 'UTC' AS received_at
FROM sensor_messages
"""

STREAM_DEDUPE_READINGS = f"""
WITH {VALID} SELECT DISTINCT machine_id, type_capteur, ts, valeur FROM timed WHERE machine_id IS NOT NULL
"""

STREAM_REPLAY_MERGE = f"""
WITH {VALID}, {READINGS},
stored AS (SELECT machine_id, valeur, ts, type_capteur FROM readings),
added AS (SELECT machine_id, valeur, ts, type_capteur FROM valid EXCEPT SELECT * FROM stored)
SELECT *, 'stored' AS origin FROM stored UNION ALL SELECT *, 'added' FROM added
"""

STREAM_ENABLED_READINGS = f"""
WITH {VALID}
SELECT msg_id, machine_id, valeur, ts, type_capteur, machine_type,
       if(type_capteur = 'temperature', target_temp, target_vib) AS target
FROM valid JOIN machine_config USING (machine_id) WHERE enabled
"""

REJECTED_MESSAGES = f"""
WITH {VALID}
SELECT msg_id,
       CASE WHEN machine_id IS NULL AND valeur IS NULL AND ts IS NULL AND type_capteur IS NULL THEN 'undecodable'
            WHEN type_capteur IS NULL OR type_capteur NOT IN ('temperature', 'vibration') THEN 'unknown_type'
            WHEN valeur IS NULL THEN 'no_value'
            WHEN msg_id NOT IN (SELECT msg_id FROM valid) THEN 'out_of_range'
            ELSE 'no_time' END AS reason,
       msg_id NOT IN (SELECT msg_id FROM valid) AS dropped, payload
FROM decoded WHERE msg_id NOT IN (SELECT msg_id FROM timed)
"""

INGEST_QUALITY_DAILY = f"""
WITH {VALID}
SELECT d.received_at::DATE AS received_day, d.msg_key, count(*) AS message_count, count(v.msg_id) AS valid_count,
       count(v.msg_id) / count(*) AS valid_share, count(d.payload) - count(DISTINCT d.payload) AS resent_count
FROM decoded d LEFT JOIN valid v ON d.msg_id = v.msg_id GROUP BY 1, 2
"""

LATE_READINGS = f"""
WITH {VALID},
swept AS (
    SELECT *,
           max(ts) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS frontier
    FROM timed)
SELECT msg_id, machine_id, type_capteur, ts, frontier, {seconds("ts", "frontier")} AS seconds_behind
FROM swept WHERE date_trunc('minute', ts) + INTERVAL 1 MINUTE <= frontier - INTERVAL 30 SECOND
"""
