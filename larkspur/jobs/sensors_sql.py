"""Reference SQL (DuckDB dialect) stating what each sensor query returns.

The constants read ``sensor_messages`` and ``reading_store`` by name.  A
message is accepted under the same rules as ``larkspur.functions.readings``:
one JSON object (NaN allowed) with a string device_id and a numeric timestamp,
temperature and humidity absent, null or numbers.  DuckDB keeps the first of
two equal keys in one object where Spark keeps the last; payloads here have
no repeated keys.
"""

from larkspur.jobs.sql_fragments import rounded_mean

_NUMERIC = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"

_DECODED = f"""
WITH m AS (SELECT * FROM sensor_messages WHERE topic = 'sensors/temperature'),
t AS (
  SELECT *,
    coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false)
      AS is_obj
  FROM m),
obj AS (SELECT *, CASE WHEN is_obj THEN payload END AS doc FROM t),
typed AS (
  SELECT *,
    json_type(doc, '$.device_id') AS t_dev,
    json_type(doc, '$.timestamp') AS t_ts,
    json_type(doc, '$.temperature') AS t_temp,
    json_type(doc, '$.humidity') AS t_hum
  FROM obj),
decoded AS (
  SELECT msg_id, topic, client_id, payload, arrival_time,
    CASE WHEN NOT is_obj THEN 'invalid_json'
         WHEN t_dev IS DISTINCT FROM 'VARCHAR' THEN 'bad_device_id'
         WHEN t_ts IS NULL OR t_ts NOT IN {_NUMERIC} THEN 'bad_timestamp'
         WHEN (t_temp IS NOT NULL AND t_temp <> 'NULL' AND t_temp NOT IN {_NUMERIC})
           OR (t_hum IS NOT NULL AND t_hum <> 'NULL' AND t_hum NOT IN {_NUMERIC})
           THEN 'bad_value' END AS reason,
    CASE WHEN t_dev = 'VARCHAR' THEN json_extract_string(doc, '$.device_id') END AS device_id,
    CASE WHEN t_ts IN {_NUMERIC} THEN CAST(json_extract_string(doc, '$.timestamp') AS DOUBLE)
         END AS reading_ts,
    CASE WHEN t_temp IN {_NUMERIC}
         THEN CAST(json_extract_string(doc, '$.temperature') AS DOUBLE) END AS temperature,
    CASE WHEN t_hum IN {_NUMERIC}
         THEN CAST(json_extract_string(doc, '$.humidity') AS DOUBLE) END AS humidity
  FROM typed),
accepted AS (
  SELECT *, 'sensor:' || device_id || ':' || CAST(CAST(trunc(reading_ts) AS BIGINT) AS VARCHAR)
         AS store_key
  FROM decoded WHERE reason IS NULL)
"""

_AS_OF = "TIMESTAMPTZ '2025-03-05 12:00:00+00'"
_TTL = "INTERVAL 3600 SECOND"


def _text(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN 'null' WHEN isnan({col}) THEN 'NaN' "
            f"ELSE CAST({col} AS VARCHAR) END")


DECODE_MESSAGES = _DECODED + """
SELECT msg_id, device_id, reading_ts, temperature, humidity, arrival_time FROM accepted
"""

QUARANTINE_MESSAGES = _DECODED + """
SELECT msg_id, payload, reason, arrival_time FROM decoded WHERE reason IS NOT NULL
"""

INGEST_REJECTS_BY_REASON = _DECODED + """
SELECT client_id, reason, count(*) AS rejected FROM decoded
WHERE reason IS NOT NULL GROUP BY client_id, reason
"""

READING_KEYS = _DECODED + "SELECT msg_id, store_key FROM accepted"

READING_LOG_LINES = _DECODED + f"""
SELECT msg_id, 'Stored: ' || store_key || ' -> temp=' || {_text('temperature')} ||
       'C, hum=' || {_text('humidity')} || '%' AS log_line
FROM accepted
"""

# The last write per key, by window: arg_max would skip a last write whose
# value is null and report an older one.
_LAST_WRITE = """
, last_write AS (
  SELECT *, row_number() OVER (PARTITION BY store_key
                               ORDER BY arrival_time DESC, msg_id DESC) AS newest
  FROM accepted)
"""

LATEST_PER_KEY = _DECODED + _LAST_WRITE + """
SELECT store_key, msg_id, device_id, reading_ts, temperature, humidity,
       arrival_time AS written_at
FROM last_write WHERE newest = 1
"""

STREAMING_LATEST_PER_KEY = LATEST_PER_KEY

SENSOR_INGEST = _DECODED + _LAST_WRITE + """
SELECT store_key, msg_id, payload AS value, device_id, reading_ts, temperature, humidity,
       arrival_time AS written_at
FROM last_write WHERE newest = 1
"""

EXPIRE_AFTER = _DECODED + f"""
SELECT msg_id, store_key, arrival_time, arrival_time + {_TTL} AS expires_at FROM accepted
WHERE arrival_time > {_AS_OF} - {_TTL} AND arrival_time <= {_AS_OF}
"""

_WRITES = f"""
, writes AS (
  SELECT store_key, value, written_at, 0 AS source_rank, CAST(NULL AS BIGINT) AS msg_id
  FROM reading_store
  UNION ALL
  SELECT store_key, payload, arrival_time, 1, msg_id FROM accepted WHERE arrival_time <= {_AS_OF}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY written_at DESC,
                               source_rank DESC, msg_id DESC NULLS LAST) AS newest
  FROM writes),
last AS (SELECT store_key, value, written_at FROM ranked WHERE newest = 1)
"""

LIVE_READINGS = _DECODED + _WRITES + f"""
SELECT store_key, value, written_at, written_at + {_TTL} AS expires_at FROM last
WHERE written_at > {_AS_OF} - {_TTL} AND written_at <= {_AS_OF}
"""

LIVE_READING_VALUES = _DECODED + _WRITES + f"""
SELECT store_key,
       json_extract_string(value, '$.device_id') AS device_id,
       CAST(json_extract_string(value, '$.timestamp') AS DOUBLE) AS reading_ts,
       CAST(json_extract_string(value, '$.temperature') AS DOUBLE) AS temperature,
       CAST(json_extract_string(value, '$.humidity') AS DOUBLE) AS humidity,
       written_at
FROM last
WHERE written_at > {_AS_OF} - {_TTL} AND written_at <= {_AS_OF}
"""

STORE_MERGE = _DECODED + f"""
, writes AS (
  SELECT store_key, value, written_at, 0 AS source_rank, CAST(NULL AS BIGINT) AS msg_id
  FROM reading_store
  UNION ALL
  SELECT store_key, payload, arrival_time, 1, msg_id FROM accepted)
SELECT store_key, value, written_at, written_at + {_TTL} AS expires_at FROM (
  SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY written_at DESC,
                               source_rank DESC, msg_id DESC NULLS LAST) AS newest
  FROM writes)
WHERE newest = 1
"""

EXPIRING_STORE = _DECODED + f"""
, writes AS (
  SELECT store_key, value, written_at, 0 AS source_rank, CAST(NULL AS BIGINT) AS msg_id
  FROM reading_store
  UNION ALL
  SELECT store_key, payload, arrival_time, 1, msg_id FROM accepted),
ordered AS (
  SELECT *, lead(written_at) OVER (PARTITION BY store_key ORDER BY written_at, source_rank, msg_id) AS next_write
  FROM writes)
SELECT store_key, value, written_at, written_at + {_TTL} AS expires_at,
       written_at + {_TTL} <= (SELECT max(arrival_time) FROM sensor_messages) AS expired
FROM ordered
WHERE next_write IS NULL OR next_write >= written_at + {_TTL}
"""

STORE_EXPIRY_SWEEP = """
SELECT store_key, value, written_at, expires_at FROM reading_store
WHERE expires_at > TIMESTAMPTZ '2025-03-01 00:30:00+00'
"""

SUBSCRIBE_TOPIC = """
SELECT msg_id, topic, client_id, payload, arrival_time FROM sensor_messages
WHERE topic = 'sensors/temperature'
"""

LATE_READINGS = _DECODED + """
SELECT msg_id, device_id, reading_ts, arrival_time,
       epoch_us(arrival_time) / 1e6 - reading_ts AS lag_seconds
FROM accepted WHERE epoch_us(arrival_time) / 1e6 - reading_ts > 600
"""

READING_MISSING_PROFILE = _DECODED + """
, counts AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE device_id IS NULL OR device_id = '') AS m_device_id,
         count(*) FILTER (WHERE reading_ts IS NULL OR isnan(reading_ts)) AS m_timestamp,
         count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS m_temperature,
         count(*) FILTER (WHERE humidity IS NULL OR isnan(humidity)) AS m_humidity
  FROM accepted),
fields AS (
  SELECT 'device_id' AS field, m_device_id AS missing_count, total FROM counts UNION ALL
  SELECT 'timestamp', m_timestamp, total FROM counts UNION ALL
  SELECT 'temperature', m_temperature, total FROM counts UNION ALL
  SELECT 'humidity', m_humidity, total FROM counts)
SELECT field, missing_count, total,
       CASE WHEN total = 0 THEN CAST(NULL AS DOUBLE) ELSE CAST(
         (1000 * missing_count) // total +
         CASE WHEN 2 * ((1000 * missing_count) % total) > total
                OR (2 * ((1000 * missing_count) % total) = total
                    AND ((1000 * missing_count) // total) % 2 = 1) THEN 1 ELSE 0 END
         AS DOUBLE) / 10.0 END AS missing_pct
FROM fields
"""

READING_DESCRIBE = _DECODED + """
, vals AS (
  SELECT CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
         CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity FROM accepted)
SELECT 'temperature' AS field, count(temperature) AS count, avg(temperature) AS mean,
       stddev_samp(temperature) AS stddev, min(temperature) AS min, max(temperature) AS max
FROM vals
UNION ALL
SELECT 'humidity', count(humidity), avg(humidity), stddev_samp(humidity), min(humidity),
       max(humidity)
FROM vals
"""

REPEATED_READING_KEYS = _DECODED + """
SELECT store_key, count(*) AS writes, count(DISTINCT payload) AS distinct_payloads,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM accepted GROUP BY store_key HAVING count(*) >= 2
"""

DEVICE_TOP_READINGS = _DECODED + """
, ranked AS (
  SELECT device_id, CAST(row_number() OVER (PARTITION BY device_id
         ORDER BY temperature DESC, msg_id) AS INTEGER) AS rank, msg_id, temperature
  FROM accepted WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT * FROM ranked WHERE rank <= 3
"""

LIVE_KEYS_PER_DEVICE = _DECODED + _WRITES + f"""
SELECT json_extract_string(value, '$.device_id') AS device_id, count(*) AS live_keys,
       max(written_at) AS last_write
FROM last
WHERE written_at > {_AS_OF} - {_TTL} AND written_at <= {_AS_OF}
GROUP BY 1
"""

DEVICE_HOURLY_STATS = _DECODED + f"""
, usable AS (
  SELECT device_id, arrival_time,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS t,
         CASE WHEN NOT isnan(humidity) THEN humidity END AS h FROM accepted)
SELECT device_id, to_timestamp(epoch_us(arrival_time) // 3600000000 * 3600) AS hour,
       count(*) AS readings,
       {rounded_mean('t')} AS mean_temperature, {rounded_mean('h')} AS mean_humidity
FROM usable GROUP BY 1, 2
"""

DEVICE_OUTAGES = _DECODED + """
, arrivals AS (
  SELECT device_id, arrival_time AS last_seen,
         lead(arrival_time) OVER (PARTITION BY device_id ORDER BY arrival_time) AS back_at
  FROM accepted),
silences AS (
  SELECT *, (epoch_us(coalesce(back_at, (SELECT max(arrival_time) FROM sensor_messages)))
             - epoch_us(last_seen)) / 1e6 AS silent_seconds FROM arrivals)
SELECT * FROM silences WHERE silent_seconds > 3600
"""

READINGS_WITH_STATUS = _DECODED + f"""
, sent AS (
  SELECT msg_id, CASE WHEN json_valid(payload) THEN payload END AS doc
  FROM sensor_messages WHERE topic = 'sensors/status'),
reports AS (
  SELECT json_extract_string(doc, '$.device_id') AS device_id,
         json_extract_string(doc, '$.status') AS status,
         CAST(json_extract_string(doc, '$.battery') AS DOUBLE) AS battery,
         CAST(json_extract_string(doc, '$.timestamp') AS DOUBLE) AS status_ts, msg_id
  FROM sent
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.device_id') = 'VARCHAR'
    AND json_type(doc, '$.status') = 'VARCHAR' AND json_type(doc, '$.timestamp') IN {_NUMERIC}
    AND coalesce(json_type(doc, '$.battery'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')),
newest AS (
  SELECT * FROM reports
  QUALIFY row_number() OVER (PARTITION BY device_id, status_ts ORDER BY msg_id DESC) = 1)
SELECT a.msg_id, a.device_id, a.reading_ts, a.temperature, r.status, r.battery, r.status_ts
FROM accepted a ASOF LEFT JOIN newest r ON a.device_id = r.device_id AND a.reading_ts >= r.status_ts
"""

TEMPERATURE_OUTLIERS = _DECODED + """
, finite AS (SELECT * FROM accepted WHERE isfinite(temperature)),
quartiles AS (
  SELECT device_id, quantile_cont(temperature, 0.25) AS q1, quantile_cont(temperature, 0.75) AS q3
  FROM finite GROUP BY device_id),
fences AS (SELECT device_id, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quartiles)
SELECT msg_id, f.device_id, temperature, low, high FROM finite f JOIN fences q ON f.device_id = q.device_id
WHERE temperature < low - 0.000001 OR temperature > high + 0.000001
"""

# What the gateway sends on, whatever the form of the feeds.
MESSAGE_GATEWAY = _DECODED + """
SELECT msg_id, CASE WHEN reason IS NULL THEN 'readings/clean' ELSE 'readings/rejected' END AS topic,
       payload, arrival_time
FROM decoded
"""

# A snapshot holds exactly the resolved store.
STORE_COMPACTION = SENSOR_INGEST


_TEMPERATURES = _DECODED + """
, temperatures AS (
  SELECT msg_id, translate(trim(device_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS device_id,
         arrival_time, temperature
  FROM accepted WHERE temperature BETWEEN -273.15 AND 1000)
"""

TEMPERATURE_SHIFTS = _TEMPERATURES + """
, centred AS (
  SELECT *, temperature - avg(temperature) OVER (PARTITION BY device_id) AS off,
         avg(temperature) OVER (PARTITION BY device_id) AS mean,
         count(*) OVER (PARTITION BY device_id) AS readings,
         row_number() OVER w - 1 AS k
  FROM temperatures WINDOW w AS (PARTITION BY device_id ORDER BY arrival_time, msg_id)),
sums AS (
  SELECT *, sum(off) OVER (PARTITION BY device_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s,
         sum(off * off) OVER (PARTITION BY device_id) AS undivided
  FROM centred),
gains AS (SELECT *, s * s * (1.0 / k + 1.0 / (readings - k)) AS gain FROM sums WHERE k > 0),
best AS (SELECT *, max(gain) OVER (PARTITION BY device_id) AS most FROM gains)
SELECT device_id, readings, arrival_time AS shifted_at, mean + s / k AS level_before,
       mean - s / (readings - k) AS level_after, CASE WHEN undivided > 0 THEN gain / undivided ELSE 0 END AS explained
FROM best WHERE gain >= most - 1e-9 * undivided
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY k) = 1
"""

HOURLY_GRID = _TEMPERATURES + """
, hours AS (
  SELECT device_id, date_trunc('hour', arrival_time) AS hour, count(*) AS readings, avg(temperature) AS temperature
  FROM temperatures GROUP BY ALL),
ends AS (SELECT device_id, min(hour) AS low, max(hour) AS high FROM hours GROUP BY device_id),
grid AS (SELECT device_id, unnest(generate_series(low, high, INTERVAL 1 HOUR)) AS hour FROM ends),
near AS (
  SELECT g.device_id, g.hour, coalesce(h.readings, 0) AS readings, h.temperature,
         (SELECT max(hour) FROM hours b WHERE b.device_id = g.device_id AND b.hour <= g.hour) AS before,
         (SELECT min(hour) FROM hours a WHERE a.device_id = g.device_id AND a.hour >= g.hour) AS after
  FROM grid g LEFT JOIN hours h ON h.device_id = g.device_id AND h.hour = g.hour)
SELECT n.device_id, n.hour, n.readings, CASE WHEN n.readings > 0 THEN n.temperature ELSE
       b.temperature + (a.temperature - b.temperature) * (epoch(n.hour) - epoch(b.hour)) / (epoch(a.hour) - epoch(b.hour))
       END AS temperature
FROM near n JOIN hours b ON b.device_id = n.device_id AND b.hour = n.before
JOIN hours a ON a.device_id = n.device_id AND a.hour = n.after
"""

SILENT_DEVICES_PEAK = """
WITH gaps AS (
  SELECT epoch_us(arrival_time) + 3600000000 AS low,
         epoch_us(coalesce(lead(arrival_time) OVER (PARTITION BY client_id ORDER BY arrival_time),
                           (SELECT max(arrival_time) FROM sensor_messages))) AS high
  FROM sensor_messages),
silences AS (SELECT * FROM gaps WHERE low < high),
changes AS (
  SELECT moment, sum(change) AS change FROM (
    SELECT low AS moment, 1 AS change FROM silences UNION ALL SELECT high, -1 FROM silences)
  GROUP BY moment HAVING sum(change) <> 0),
levels AS (
  SELECT moment, lead(moment) OVER (ORDER BY moment) AS until, CAST(sum(change) OVER (ORDER BY moment) AS BIGINT) AS silent_clients
  FROM changes)
SELECT make_timestamptz(moment) AS starts_at, make_timestamptz(until) AS ends_at, silent_clients
FROM levels WHERE silent_clients = (SELECT max(silent_clients) FROM levels) AND silent_clients > 0
"""

LIVE_STATUS_JOIN = _DECODED + """
, sent AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM sensor_messages WHERE topic = 'sensors/status'),
reports AS (
  SELECT msg_id, arrival_time, json_extract_string(doc, '$.device_id') AS device_id,
         json_extract_string(doc, '$.status') AS status
  FROM sent WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.device_id') = 'VARCHAR'
    AND json_type(doc, '$.status') = 'VARCHAR')
SELECT a.msg_id, a.device_id, a.temperature, r.msg_id AS report_id, r.status
FROM accepted a JOIN reports r ON r.device_id = a.device_id
  AND (r.arrival_time, r.msg_id) < (a.arrival_time, a.msg_id)
  AND epoch_us(a.arrival_time) - epoch_us(r.arrival_time) <= 600000000
QUALIFY row_number() OVER (PARTITION BY a.msg_id ORDER BY r.arrival_time DESC, r.msg_id DESC) = 1
"""

REFERENCE_SQL = {
    "sensor_ingest": SENSOR_INGEST,
    "store_compaction": STORE_COMPACTION,
    "expiring_store_run": EXPIRING_STORE,
    "live_readings": LIVE_READINGS,
    "store_merge": STORE_MERGE,
    "store_expiry_sweep": STORE_EXPIRY_SWEEP,
    "subscribe_topic": SUBSCRIBE_TOPIC,
    "streaming_latest_per_key": STREAMING_LATEST_PER_KEY,
    "live_reading_values": LIVE_READING_VALUES,
    "late_readings": LATE_READINGS,
    "decode_messages": DECODE_MESSAGES,
    "quarantine_messages": QUARANTINE_MESSAGES,
    "ingest_rejects_by_reason": INGEST_REJECTS_BY_REASON,
    "reading_keys": READING_KEYS,
    "reading_log_lines": READING_LOG_LINES,
    "latest_per_key": LATEST_PER_KEY,
    "expire_after": EXPIRE_AFTER,
    "reading_missing_profile": READING_MISSING_PROFILE,
    "reading_describe": READING_DESCRIBE,
    "repeated_reading_keys": REPEATED_READING_KEYS,
    "device_top_readings": DEVICE_TOP_READINGS,
    "live_keys_per_device": LIVE_KEYS_PER_DEVICE,
    "device_hourly_stats": DEVICE_HOURLY_STATS,
    "device_outages": DEVICE_OUTAGES,
    "readings_with_status": READINGS_WITH_STATUS,
    "temperature_outliers": TEMPERATURE_OUTLIERS,
    "temperature_shifts": TEMPERATURE_SHIFTS,
    "hourly_grid": HOURLY_GRID,
    "live_status_join": LIVE_STATUS_JOIN,
    "silent_devices_peak": SILENT_DEVICES_PEAK,
    "message_gateway": MESSAGE_GATEWAY,
}
