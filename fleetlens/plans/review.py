"""Jobs that look back on what happened: incidents, navigation goals, and the choice of limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import goals, incidents, limits
from fleetlens.sources.tables import Tables, scratch_dir

INCIDENT_LOG_SQL = """
WITH a AS (SELECT run_id, unnest(CASE WHEN type = 'deadlock' THEN robots ELSE [robot_id] END) AS robot_id, type,
    CASE WHEN type IN ('health', 'early_warning') THEN ts ELSE epoch_ms(try_strptime(window_start, '%Y-%m-%d %H:%M:%S')) END AS a,
    CASE WHEN type IN ('health', 'early_warning') THEN ts ELSE epoch_ms(try_strptime(window_end, '%Y-%m-%d %H:%M:%S')) END AS b,
    list_concat(coalesce(threshold_reasons, []), [channel]) AS ch
  FROM anomalies WHERE type IN ('health', 'early_warning', 'livelock', 'deadlock')),
v AS (SELECT * FROM a WHERE robot_id IS NOT NULL AND a <= b),
m AS (SELECT *, max(b) OVER (PARTITION BY run_id, robot_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM v),
n AS (SELECT *, sum(CASE WHEN a <= top + 60000 THEN 0 ELSE 1 END)
        OVER (PARTITION BY run_id, robot_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS i FROM m),
g AS (SELECT run_id, robot_id, min(a) AS a, max(b) AS b, count(DISTINCT (type, a, b)) AS n, list_sort(list(DISTINCT type)) AS types,
        list_sort(list_distinct(flatten(list(ch)))) AS channels FROM n GROUP BY run_id, robot_id, i),
f AS (SELECT run_id, robot_id, fault_id, start_ts AS s, coalesce(end_ts, start_ts + 1000 * (end_time_s - start_time_s)) AS e FROM injected_faults)
SELECT run_id, robot_id, a AS start_ts, b AS end_ts, n AS n_alerts, types, channels,
  coalesce((SELECT list_sort(list(DISTINCT fault_id)) FROM f WHERE f.run_id IS NOT DISTINCT FROM g.run_id AND f.robot_id = g.robot_id
              AND s <= b AND a <= e AND s <= e), []) AS fault_ids
FROM g
"""
GOAL_RESULTS_SQL = """
WITH e AS (SELECT run_id, robot_id, ts, count(*) FILTER (WHERE feed = 'result') AS r, min(result.status) FILTER (WHERE feed = 'result') AS status
           FROM sensor_feed WHERE feed IN ('goal', 'result') GROUP BY ALL),
n AS (SELECT *, lead(ts) OVER w AS end_ts, CASE WHEN lead(r) OVER w > 0 THEN lead(status) OVER w WHEN lead(r) OVER w = 0 THEN 'replaced' END AS outcome
      FROM e WINDOW w AS (PARTITION BY run_id, robot_id ORDER BY ts)),
o AS (SELECT run_id, robot_id, ts, goal.node AS node, CASE WHEN NOT isnan(goal.x) THEN goal.x END AS x, CASE WHEN NOT isnan(goal.y) THEN goal.y END AS y
      FROM sensor_feed WHERE feed = 'goal'
      QUALIFY row_number() OVER (PARTITION BY run_id, robot_id, ts ORDER BY node NULLS LAST, x NULLS LAST, y NULLS LAST) = 1),
p AS (SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py, row_number() OVER w AS i FROM o WINDOW w AS (PARTITION BY run_id, robot_id ORDER BY ts)),
d AS (SELECT p.*, end_ts, outcome, (end_ts - p.ts) / 1000.0 AS duration_s,
        sqrt((p.x - CASE WHEN i = 1 THEN s.x ELSE px END) ^ 2 + (p.y - CASE WHEN i = 1 THEN s.y ELSE py END) ^ 2) AS dist
      FROM p JOIN n ON n.run_id IS NOT DISTINCT FROM p.run_id AND n.robot_id = p.robot_id AND n.ts = p.ts
      LEFT JOIN fleet_roster f ON f.run_id IS NOT DISTINCT FROM p.run_id AND f.robot_id = p.robot_id
      LEFT JOIN road_nodes s ON s.id = f.start_node),
b AS (SELECT *, CASE WHEN dist IS NOT NULL THEN greatest(60, dist / 0.15 + 20) END AS budget_s FROM d)
SELECT run_id, robot_id, ts AS sent_ts, node AS goal_node, outcome, end_ts, duration_s, budget_s, duration_s > budget_s AS late FROM b
"""
LIMIT_TRADEOFF_SQL = """
WITH f AS (SELECT run_id, robot_id, fault_id, start_ts, max(coalesce(end_ts, start_ts + 1000 * (end_time_s - start_time_s))) AS e,
    CASE fault_type WHEN 'thermal_drift' THEN 'motor_temp' WHEN 'current_spike' THEN 'motor_current' WHEN 'battery_collapse' THEN 'battery_pct'
      WHEN 'intermittent_burst' THEN params.channel END AS channel FROM injected_faults GROUP BY ALL),
iv AS (SELECT run_id, robot_id, start_ts, coalesce(end_ts, start_ts + 1000 * (end_time_s - start_time_s)) AS e FROM injected_faults),
t AS (SELECT run_id, robot_id, ts, motor_temp, motor_current, battery_pct, NOT EXISTS (SELECT 1 FROM iv WHERE iv.run_id IS NOT DISTINCT FROM
        t.run_id AND iv.robot_id = t.robot_id AND t.ts BETWEEN iv.start_ts AND iv.e) AS ok FROM telemetry t),
r AS (SELECT * FROM (SELECT run_id, robot_id, ts, ok, 'motor_temp' AS channel, motor_temp AS bad FROM t
        UNION ALL SELECT run_id, robot_id, ts, ok, 'motor_current', motor_current FROM t
        UNION ALL SELECT run_id, robot_id, ts, ok, 'battery_pct', -battery_pct FROM t) WHERE bad IS NOT NULL AND NOT isnan(bad)),
w AS (SELECT f.channel, max(r.bad) AS bad FROM f JOIN r ON r.channel = f.channel AND r.run_id IS NOT DISTINCT FROM f.run_id
        AND r.robot_id = f.robot_id AND r.ts BETWEEN f.start_ts AND f.e GROUP BY f.channel, f.run_id, f.robot_id, f.fault_id, f.start_ts),
c AS (SELECT channel, bad, sum(n) AS n, sum(k) AS k FROM (SELECT channel, bad, CASE WHEN ok THEN 1 ELSE 0 END AS n, 0 AS k FROM r
        UNION ALL SELECT channel, bad, 0, 1 FROM w) GROUP BY ALL),
s AS (SELECT *, sum(n) OVER o - n AS n_false, sum(k) OVER o - k AS n_found, sum(n) OVER (PARTITION BY channel) AS n_all
      FROM c WINDOW o AS (PARTITION BY channel ORDER BY bad DESC))
SELECT channel, CASE WHEN channel = 'battery_pct' THEN 0 - bad ELSE bad END AS hard_limit, CAST(n_found AS BIGINT) AS n_found,
  n_found / nullif((SELECT count(*) FROM f WHERE f.channel = s.channel), 0) AS recall, CAST(n_false AS BIGINT) AS n_false, n_false / nullif(n_all, 0) AS false_rate
FROM s
"""


def incident_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived alerts condensed into incidents per robot."""
    t = Tables(spark, tables_dir)
    return incidents.incident_log(t.anomalies, t.injected_faults)


def goal_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every navigation goal ended, and whether it was late."""
    t = Tables(spark, tables_dir)
    return goals.goal_results(t.sensor_feed, t.fleet_roster, t.road_nodes)


def limit_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults found and false alarms for every reading taken as a hard limit."""
    t = Tables(spark, tables_dir)
    return limits.limit_tradeoff(spark, t.telemetry, t.injected_faults, scratch_dir(spark, "limits"))
