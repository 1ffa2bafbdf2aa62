"""Jobs on road traffic, robot use and detection under load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import evaluation as EV
from fleetlens.operators import usage as US
from fleetlens.sources.tables import Tables, scratch_dir

EDGE_TRAFFIC_SQL = """
WITH r AS (SELECT run_id, robot_id, ts, min(current_edge) AS e FROM telemetry GROUP BY ALL),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= 15000 AND e IS NOT DISTINCT FROM lag(e) OVER w THEN 0 ELSE 1 END AS new
      FROM r WINDOW w AS (PARTITION BY run_id, robot_id ORDER BY ts)),
n AS (SELECT *, sum(new) OVER (PARTITION BY run_id, robot_id ORDER BY ts) AS visit FROM s),
v AS (SELECT run_id, robot_id, e, min(ts) AS a, max(ts) AS b FROM n WHERE e IS NOT NULL GROUP BY run_id, robot_id, visit, e),
p AS (SELECT x.e, x.run_id, x.a, count(*) AS busy FROM (SELECT DISTINCT e, run_id, a FROM v) x
      JOIN v y ON x.e = y.e AND x.run_id IS NOT DISTINCT FROM y.run_id AND y.a <= x.a AND x.a <= y.b GROUP BY ALL),
t AS (SELECT e, count(*) AS n, avg((b - a) / 1000.0) AS m FROM v GROUP BY e),
k AS (SELECT e, max(busy) AS peak FROM p GROUP BY e)
SELECT g.id AS edge_id, coalesce(t.n, 0) AS n_visits, t.m AS mean_visit_s, coalesce(k.peak, 0) AS peak, g.capacity,
       coalesce(k.peak, 0) > g.capacity AS over_capacity
FROM road_edges g LEFT JOIN t ON g.id = t.e LEFT JOIN k ON g.id = k.e
"""
FLEET_UTILISATION_SQL = """
WITH c AS (SELECT run_id, robot_id, ts, task_state AS st, CASE WHEN NOT isnan(x) THEN x END AS x, CASE WHEN NOT isnan(y) THEN y END AS y FROM telemetry),
o AS (SELECT *, row_number() OVER (PARTITION BY run_id, robot_id, ts ORDER BY st NULLS LAST, x NULLS LAST, y NULLS LAST) AS i FROM c),
n AS (SELECT *, lead(ts) OVER w - ts AS gap, lead(x) OVER w - x AS dx, lead(y) OVER w - y AS dy
      FROM o WHERE i = 1 WINDOW w AS (PARTITION BY run_id, robot_id ORDER BY ts)),
s AS (SELECT *, CASE WHEN gap <= 15000 THEN gap / 1000.0 ELSE 0 END AS span, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM n),
d AS (SELECT run_id, robot_id, day,
        sum(CASE WHEN st = 'moving' THEN span ELSE 0 END) AS moving_s, sum(CASE WHEN st = 'idle' THEN span ELSE 0 END) AS idle_s,
        sum(CASE WHEN st = 'blocked' THEN span ELSE 0 END) AS blocked_s, sum(CASE WHEN st = 'charging' THEN span ELSE 0 END) AS charging_s,
        sum(CASE WHEN st IN ('moving', 'idle', 'blocked', 'charging') THEN 0 ELSE span END) AS other_s,
        sum(CASE WHEN span > 0 THEN coalesce(sqrt(dx * dx + dy * dy), 0) ELSE 0 END) AS distance_m, sum(span) AS total
      FROM s GROUP BY ALL)
SELECT run_id, robot_id, day, moving_s, idle_s, blocked_s, charging_s, other_s, distance_m,
       CASE WHEN total > 0 THEN moving_s / total END AS utilisation FROM d
"""
DETECTION_UNDER_LOAD_SQL = """
WITH b AS (SELECT run_id, robot_id, count(*) AS n FROM telemetry WHERE run_id IN (SELECT run_id FROM load_trials) GROUP BY ALL),
f AS (SELECT DISTINCT run_id, robot_id FROM injected_faults), a AS (SELECT DISTINCT run_id, robot_id FROM anomalies WHERE type = 'health'),
s AS (SELECT b.*, f.robot_id IS NOT NULL AS faulty, a.robot_id IS NOT NULL AS flagged
      FROM b LEFT JOIN f USING (run_id, robot_id) LEFT JOIN a USING (run_id, robot_id)),
c AS (SELECT run_id, sum(n) AS n, count(*) FILTER (WHERE faulty AND flagged) AS tp, count(*) FILTER (WHERE flagged AND NOT faulty) AS fp,
        count(*) FILTER (WHERE faulty AND NOT flagged) AS fn, count(*) FILTER (WHERE NOT faulty AND NOT flagged) AS tn FROM s GROUP BY run_id)
SELECT t.run_id, t.level, t.robots, t.target_rate, CASE WHEN t.duration_s <> 0 THEN coalesce(c.n, 0) / t.duration_s END AS achieved_rate,
       coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn, coalesce(tn, 0) AS tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM load_trials t LEFT JOIN c USING (run_id)
"""


def edge_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, peak occupancy and overload of every road edge."""
    t = Tables(spark, tables_dir)
    return US.edge_traffic(t.telemetry, t.road_edges)


def fleet_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each robot did with each day."""
    return US.fleet_utilisation(Tables(spark, tables_dir).telemetry)


def detection_under_load(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """How well health alerts find the faulty robots of each load trial; also stored as CSV."""
    t = Tables(spark, tables_dir)
    trials = EV.detection_under_load(t.load_trials, t.telemetry, t.anomalies, t.injected_faults)
    trials.coalesce(1).write.option("header", True).csv(out_path or scratch_dir(spark, "detection-under-load"))
    return trials
