"""DuckDB SQL for monitoring queries, exploding samples into per-minute lookback windows."""

from kerbstone.plans.vehicles_sql import NOW, to_utc

SERIES_KEYS = "job, instance, hostname, cpu, mode, mountpoint, fstype"
TARGET_KEYS = "instance, hostname, mountpoint"
ALERT_KEYS = f"rule, {TARGET_KEYS}"

REAL_DISK_FILTER = """job = 'ubuntu-node'
AND coalesce(fstype, '') NOT IN ('tmpfs', 'devtmpfs', 'overlay', 'squashfs', 'fuse.lxcfs')
AND NOT regexp_matches(coalesce(mountpoint, ''), '^(/run|/snap|/var/lib/docker/overlay2)')"""


def _seen(condition: str, lookback_minutes: int = 5) -> str:
    return f"""
SELECT * FROM (
  SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range({lookback_minutes} + 1))) AS eval_ts
  FROM (SELECT DISTINCT metric, {SERIES_KEYS}, {to_utc("ts")} AS ts, value
        FROM metric_samples WHERE isfinite(value) AND {condition}))
WHERE ts <= eval_ts AND ts > eval_ts - INTERVAL {lookback_minutes} MINUTE"""


def _usage_sql(
    labels: str, condition: str, available_metric: str, size_metric: str, size_col: str
) -> str:
    return f"""
SELECT {labels}, eval_ts,
       last(value ORDER BY ts, value) FILTER (metric = '{available_metric}') AS available_bytes,
       last(value ORDER BY ts, value) FILTER (metric = '{size_metric}') AS {size_col},
       100 * (1 - available_bytes / {size_col}) AS used_percent
FROM ({_seen(f"{condition} AND metric IN ('{available_metric}', '{size_metric}')")})
GROUP BY {labels}, eval_ts HAVING available_bytes IS NOT NULL AND {size_col} > 0"""


COUNTER_RATE = f"""
SELECT {SERIES_KEYS}, eval_ts, count(*) AS samples,
       sum(if(value < earlier, value, value - earlier))
         / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate
FROM (SELECT *, lag(value) OVER (PARTITION BY {SERIES_KEYS}, eval_ts ORDER BY ts) AS earlier
      FROM ({_seen("metric = 'node_cpu_seconds_total'")}))
GROUP BY ALL HAVING count(*) >= 2"""

CPU_BUSY_PERCENT = f"""
SELECT instance, hostname, eval_ts, count(*) AS cores, 100 * (1 - avg(rate)) AS busy_percent
FROM ({COUNTER_RATE}) WHERE job = 'ubuntu-node' AND mode = 'idle' GROUP BY ALL"""

MEMORY_USED_PERCENT = _usage_sql(
    "instance, hostname",
    "job = 'ubuntu-node'",
    "node_memory_MemAvailable_bytes",
    "node_memory_MemTotal_bytes",
    "total_bytes",
)

DISK_USED_PERCENT = _usage_sql(
    TARGET_KEYS,
    REAL_DISK_FILTER,
    "node_filesystem_avail_bytes",
    "node_filesystem_size_bytes",
    "size_bytes",
)

DISK_FILL_FORECAST = f"""
SELECT {TARGET_KEYS}, eval_ts, count(*) AS samples,
       regr_intercept(value, (epoch_us(ts) - epoch_us(eval_ts)) / 1e6 - 86400) AS predicted_bytes
FROM ({_seen(f"{REAL_DISK_FILTER} AND metric = 'node_filesystem_avail_bytes'", 360)})
GROUP BY ALL HAVING min(ts) < max(ts)"""

_UP_STATUS = f"""
SELECT instance, hostname, eval_ts, last(value ORDER BY ts, value) AS up, max(ts) AS newest
FROM ({_seen("job = 'ubuntu-node' AND metric = 'up'")}) GROUP BY ALL"""

HOST_AVAILABILITY_RUNS = f"""
WITH current AS ({_UP_STATUS}),
clock AS (
  SELECT instance, hostname, unnest(generate_series(
           min(eval_ts), max(newest) + INTERVAL 1 MINUTE - INTERVAL 1 MICROSECOND,
           INTERVAL 1 MINUTE)) AS eval_ts
  FROM current GROUP BY instance, hostname),
states AS (
  SELECT clock.*, CASE WHEN up = 0 THEN 'down' WHEN up <> 0 THEN 'up' ELSE 'no_data' END AS state
  FROM clock LEFT JOIN current ON clock.instance = current.instance
    AND clock.hostname IS NOT DISTINCT FROM current.hostname AND clock.eval_ts = current.eval_ts)
SELECT instance, hostname, min(eval_ts) AS first_minute, max(eval_ts) AS last_minute, state,
       count(*) AS minutes
FROM (SELECT *, eval_ts - to_minutes(row_number() OVER (
               PARTITION BY instance, hostname, state ORDER BY eval_ts)) AS run FROM states)
GROUP BY instance, hostname, state, run"""

_RULES = """
SELECT * FROM (VALUES
  ('HostDown', 'up', 0, 1, 5),
  ('CPUHighWarning', 'cpu', 80, 10, 5),
  ('CPUHighCritical', 'cpu', 90, 10, 5),
  ('MemoryHighWarning', 'memory', 85, 10, 5),
  ('MemoryHighCritical', 'memory', 95, 5, 5),
  ('DiskUsageHighWarning', 'disk', 80, 10, 10),
  ('DiskUsageHighCritical', 'disk', 90, 5, 10),
  ('DiskWillFillSoon', 'forecast', 0, 15, 30)) rules(rule, signal, threshold, pending, keep)"""

ALERT_RULE_EVALUATION = f"""
SELECT {ALERT_KEYS}, eval_ts, if(rule LIKE '%Warning', 'warning', 'critical') AS severity, value,
       CASE signal WHEN 'up' THEN round(value, 6) = 0 WHEN 'forecast' THEN round(value, 6) < 0
                   ELSE round(value, 6) > threshold END AS breached
FROM (
  SELECT 'disk' AS signal, {TARGET_KEYS}, eval_ts, used_percent AS value FROM ({DISK_USED_PERCENT})
  UNION ALL SELECT 'forecast', {TARGET_KEYS}, eval_ts, predicted_bytes FROM ({DISK_FILL_FORECAST})
  UNION ALL SELECT 'up', instance, hostname, NULL, eval_ts, up FROM ({_UP_STATUS})
  UNION ALL SELECT 'cpu', instance, hostname, NULL, eval_ts, busy_percent FROM ({CPU_BUSY_PERCENT})
  UNION ALL SELECT 'memory', instance, hostname, NULL, eval_ts, used_percent
            FROM ({MEMORY_USED_PERCENT}))
JOIN ({_RULES}) USING (signal)"""


def _runs_sql(evaluations: str) -> str:
    """Build CTEs that group consecutive evaluations with the same breach status into runs.

    `settled_at` is the run's first evaluation once its pending or keep-firing period has elapsed.
    """
    return f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {ALERT_KEYS} ORDER BY eval_ts)
            - row_number() OVER (PARTITION BY {ALERT_KEYS}, breached ORDER BY eval_ts) AS run
  FROM ({evaluations}) JOIN ({_RULES}) USING (rule)),
grouped AS (
  SELECT {ALERT_KEYS}, severity, breached, min(eval_ts) AS began, list(eval_ts) AS times,
         min(eval_ts) + to_minutes(any_value(if(breached, pending, keep))) AS due
  FROM numbered GROUP BY {ALERT_KEYS}, severity, breached, run),
runs AS (
  SELECT *, coalesce(last_value(if(settled_at IS NULL, NULL, breached) IGNORE NULLS) OVER (
              PARTITION BY {ALERT_KEYS} ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
              false) AS was_firing,
         began = min(began) OVER (PARTITION BY {ALERT_KEYS}) AS is_first
  FROM (SELECT *, list_min([t FOR t IN times IF t >= due]) AS settled_at FROM grouped))"""


def _episodes_sql(evaluations: str) -> str:
    return f"""{_runs_sql(evaluations)}
SELECT {ALERT_KEYS}, severity, began AS pending_since, settled_at AS fired_at,
       lead(settled_at) OVER (PARTITION BY {ALERT_KEYS} ORDER BY began) AS resolved_at
FROM runs WHERE settled_at IS NOT NULL AND breached <> was_firing QUALIFY breached"""


ALERT_EPISODES = _episodes_sql(ALERT_RULE_EVALUATION)

_GAP_FILLED_EVALUATIONS = f"""
WITH evaluated AS MATERIALIZED ({ALERT_RULE_EVALUATION})
SELECT {ALERT_KEYS}, severity, eval_ts, breached FROM evaluated
UNION ALL
SELECT {ALERT_KEYS}, severity,
       unnest(generate_series(eval_ts + INTERVAL 1 MINUTE,
                              least(following - INTERVAL 1 MINUTE, {NOW}), INTERVAL 1 MINUTE)), true
FROM (SELECT *, lead(eval_ts) OVER (PARTITION BY {ALERT_KEYS} ORDER BY eval_ts) AS following
      FROM evaluated)"""

ALERT_EPISODES_WITH_SILENCE = _episodes_sql(_GAP_FILLED_EVALUATIONS)

ALERT_STATE_STREAM = f"""{_runs_sql(ALERT_RULE_EVALUATION)}
SELECT {ALERT_KEYS}, began AS changed_at,
       if(was_firing, if(breached, 'Recovering', 'Firing'), if(breached, 'Normal', 'Pending'))
         AS from_state,
       if(was_firing, if(breached, 'Firing', 'Recovering'), if(breached, 'Pending', 'Normal'))
         AS to_state
FROM runs WHERE breached OR NOT is_first
UNION ALL
SELECT {ALERT_KEYS}, settled_at, if(breached, 'Pending', 'Recovering'), if(breached, 'Firing', 'Normal')
FROM runs WHERE settled_at IS NOT NULL AND breached <> was_firing"""

ALERT_STATE_LIVE = ALERT_STATE_STREAM

_STATES = "['Normal', 'Pending', 'Firing', 'Recovering']"

ALERT_TRANSITION_COUNTS = f"""
SELECT rule, from_state,
       [{{'to_state': state, 'changes': len([m FOR m IN moves IF m = [from_state, state]])}}
        FOR state IN {_STATES}] AS exits
FROM (SELECT rule, moves, unnest({_STATES}) AS from_state
      FROM (SELECT rule, list([from_state, to_state]) AS moves
            FROM ({_RULES}) LEFT JOIN ({ALERT_STATE_STREAM}) USING (rule) GROUP BY rule))"""

# The recursive CTE processes each alert group's notification checks sequentially.
ALERT_NOTIFICATIONS = f"""
WITH RECURSIVE grouped AS MATERIALIZED (
  SELECT rule, hostname, severity, list(fired_at) AS fired, list(resolved_at) AS resolved
  FROM ({ALERT_EPISODES}) GROUP BY ALL),
checks AS (
  SELECT *, TIMESTAMP '0001-01-01' AS checked_at, 0::BIGINT AS firing_count,
         0::BIGINT AS new_count, 0::BIGINT AS resolved_count, NULL::TIMESTAMP AS last_sent
  FROM grouped
  UNION ALL
  SELECT rule, hostname, severity, fired, resolved, due, firing_count + news - gone, news, gone,
         if(news + gone > 0 OR due >= last_sent + INTERVAL 4 HOUR, due, last_sent)
  FROM (SELECT *, len([t FOR t IN fired IF t > checked_at AND t <= due]) AS news,
               len([t FOR t IN resolved IF t > checked_at AND t <= due]) AS gone
        FROM (SELECT *, if(firing_count > 0, checked_at + INTERVAL 5 MINUTE,
                           list_min([t FOR t IN fired IF t > checked_at]) + INTERVAL 30 SECOND) due
              FROM checks))
  WHERE due <= {NOW})
SELECT rule, hostname, severity, checked_at AS sent_at, firing_count, new_count, resolved_count
FROM checks WHERE last_sent = checked_at"""

# Covers notification routing, content and timing; free-form message text is omitted.
ALERT_NOTIFICATIONS_STREAM = ALERT_NOTIFICATIONS

ALERTS_PER_NOTIFICATION = f"""
SELECT e.rule, instance, e.hostname, mountpoint, fired_at, sent_at,
       if(resolved_at <= sent_at, 'resolved', 'firing') AS status, e.severity,
       if(e.rule = 'HostDown', 'availability', lower(regexp_extract(e.rule, 'CPU|Memory|Disk')))
         AS category
FROM ({ALERT_EPISODES}) e JOIN ({ALERT_NOTIFICATIONS}) n
  ON e.rule = n.rule AND e.hostname IS NOT DISTINCT FROM n.hostname AND fired_at <= sent_at
QUALIFY status = 'firing' OR sent_at = min(sent_at) OVER (
  PARTITION BY e.rule, instance, e.hostname, mountpoint, fired_at, status)"""

HOST_DASHBOARD = f"""
WITH episodes AS MATERIALIZED ({ALERT_EPISODES}),
hours AS (
  SELECT instance, hostname, date_trunc('hour', eval_ts) AS hour_start,
         count(*) FILTER (NOT breached) AS up_minutes, count(*) FILTER (breached) AS down_minutes,
         avg(busy_percent) AS cpu_mean, max(busy_percent) AS cpu_max,
         avg(memory) AS memory_mean, max(memory) AS memory_max, max(disk) AS disk_max
  FROM (FROM ({ALERT_RULE_EVALUATION}) WHERE rule = 'HostDown'
        UNION ALL BY NAME FROM ({CPU_BUSY_PERCENT})
        UNION ALL BY NAME SELECT *, used_percent AS memory FROM ({MEMORY_USED_PERCENT})
        UNION ALL BY NAME SELECT *, used_percent AS disk FROM ({DISK_USED_PERCENT}))
  GROUP BY ALL)
SELECT *, (SELECT count(*) FROM episodes e
           WHERE e.instance = hours.instance AND e.hostname IS NOT DISTINCT FROM hours.hostname
             AND fired_at < hour_start + INTERVAL 1 HOUR
             AND coalesce(resolved_at > hour_start, true)) AS alerts_firing
FROM hours"""
