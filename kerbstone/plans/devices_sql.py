"""DuckDB reference SQL for the device and subscription queries."""

from kerbstone.plans.vehicles_sql import json_number, trim_sql, to_utc

RECORDS = f"SELECT record_id, {to_utc('ts')} AS ts, topic, value FROM device_records"
TOPIC_PREFIX_PATTERN = "[A-Za-z0-9]+-[0-9]+-[0-9]+-([A-Za-z0-9]{2}_){5}[A-Za-z0-9]{2}-"

ROUTED_RECORDS = f"""
SELECT *, split_part(topic, '-', 4) AS device_id, split_part(topic, '-', 5) AS name
FROM ({RECORDS}) WHERE regexp_full_match(topic, '{TOPIC_PREFIX_PATTERN}[A-Za-z0-9_]+-*') AND json_valid(value)"""

DEVICE_ROUTE_STREAM = f"""
SELECT record_id, device_id, name, '/come-out/' || device_id AS destination,
       '{{"' || name || '":' || value || '}}' AS payload
FROM ({ROUTED_RECORDS})"""

DEVICE_ROUTE_AUDIT = f"""
SELECT topic, CASE
         WHEN NOT regexp_full_match(topic, '{TOPIC_PREFIX_PATTERN}[A-Za-z0-9_-]+') THEN 'not_subscribed'
         WHEN len(string_split(rtrim(topic, '-'), '-')) <> 5 THEN 'bad_topic'
         WHEN json_valid(value) THEN 'routed' ELSE 'bad_json' END AS outcome,
       count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({RECORDS}) GROUP BY ALL"""

DEVICE_LATEST_STATE = f"""
SELECT device_id, list({{'name': name, 'value': value}} ORDER BY name) AS state,
       max(ts) AS updated_at
FROM (SELECT * FROM ({ROUTED_RECORDS})
      QUALIFY row_number() OVER (PARTITION BY device_id, name ORDER BY ts DESC, record_id DESC) = 1)
GROUP BY device_id"""

# Each effective log entry's device subscriptions stay active until the user's next effective entry.
_SUBSCRIPTION_INTERVALS = f"""
SELECT DISTINCT user_id, entry_id, since, until, {trim_sql("item")} AS device_id FROM (
  SELECT *, unnest(string_split(if(text ^@ '[' AND ends_with(text, ']'), text[2:-2], text), ','))
              AS item
  FROM (SELECT user_id, entry_id, if(kind = 'subscribe', device_ids, '') AS text,
               {to_utc("ts")} AS since,
               {to_utc("lead(ts) OVER (PARTITION BY user_id ORDER BY ts, entry_id)")} AS until
        FROM subscription_log
        WHERE kind = 'disconnect' OR (kind = 'subscribe' AND {trim_sql("device_ids")} <> '')))
WHERE device_id <> ''"""

SUBSCRIPTION_CURRENT = f"""
SELECT user_id, device_id, since AS subscribed_at FROM ({_SUBSCRIPTION_INTERVALS}) WHERE until IS NULL"""

SUBSCRIPTION_FANOUT_STREAM = f"""
SELECT record_id, user_id, device_id, name, payload
FROM ({DEVICE_ROUTE_STREAM}) JOIN ({SUBSCRIPTION_CURRENT}) USING (device_id)"""

SUBSCRIPTION_DELIVERY_STREAM = f"""
SELECT record_id, user_id, device_id, name, ts, since AS subscribed_at,
       '{{"' || name || '":' || value || '}}' AS payload
FROM ({ROUTED_RECORDS}) JOIN ({_SUBSCRIPTION_INTERVALS}) USING (device_id)
WHERE ts >= since AND (until IS NULL OR ts < until)"""

SUBSCRIPTION_DELIVERY_REPLAY = f"""
SELECT user_id, device_id, count(*) AS deliveries, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({ROUTED_RECORDS}) JOIN ({_SUBSCRIPTION_INTERVALS}) USING (device_id)
WHERE ts >= since AND (until IS NULL OR ts < until) GROUP BY ALL"""

DEVICE_VALUE_CONCAT = f"""
SELECT topic, date_trunc('hour', ts) AS hour_start, count(*) AS records,
       string_agg(value, '' ORDER BY ts, record_id) AS joined
FROM ({RECORDS}) WHERE value IS NOT NULL GROUP BY ALL"""

DEVICE_VALUE_FLATTEN = f"""
SELECT record_id, row_index, cell_index, {json_number("element", "$")} AS cell FROM (
  SELECT *, unnest(range(len(cells)))::INT AS cell_index, unnest(cells) AS element FROM (
    SELECT record_id, unnest(range(len(items)))::INT AS row_index,
           json_extract(unnest(items), '$[*]') AS cells
    FROM (SELECT record_id, json_extract(if(json_valid(value), value, NULL), '$[*]') AS items
          FROM device_records)))"""

DEVICE_LOG_REORDER = """
SELECT record_id,
       row_number() OVER (ORDER BY is_digit, if(is_digit, NULL, [value, topic]), ts, record_id)
         AS line_number,
       is_digit, topic || ' ' || value AS line
FROM (SELECT *, regexp_matches(value, '^[0-9]') AS is_digit FROM device_records)
WHERE value <> ''"""
