"""Jobs over the road map: adjacency, distances, map matching and mission legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import graph as G
from fleetlens.sources.tables import Tables

ROUTABLE_GRAPH_SQL = """
WITH n AS (SELECT id FROM road_nodes WHERE kind NOT IN ('repair', 'reserve')),
e AS (SELECT * FROM road_edges WHERE "from" IN (SELECT id FROM n) AND "to" IN (SELECT id FROM n))
SELECT "from" AS node, "to" AS neighbor, id AS edge_id, length FROM e
UNION ALL SELECT "to", "from", id, length FROM e WHERE "from" <> "to"
"""
SNAP_TO_NODE_SQL = """
SELECT t.ts, t.robot_id, t.run_id, t.x, t.y, arg_min(n.id, (sqrt((t.x - n.x) ^ 2 + (t.y - n.y) ^ 2), n.seq)) AS node_id,
       min(sqrt((t.x - n.x) ^ 2 + (t.y - n.y) ^ 2)) AS dist
FROM (SELECT row_number() OVER () AS rid, * FROM telemetry WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)) t
CROSS JOIN road_nodes n
GROUP BY t.rid, t.ts, t.robot_id, t.run_id, t.x, t.y
"""
SNAP_TO_EDGE_SQL = """
WITH seg AS (
  SELECT e.id, e.seq, a.x AS ax, a.y AS ay, b.x AS ex, b.y AS ey FROM road_edges e
  JOIN road_nodes a ON a.id = e."from" JOIN road_nodes b ON b.id = e."to"),
p AS (SELECT row_number() OVER () AS rid, ts, robot_id, run_id, x, y FROM telemetry
      WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
c AS (
  SELECT p.*, seg.id, seg.seq, seg.ax, seg.ay, seg.ex, seg.ey,
    CASE WHEN (ex - ax) ^ 2 + (ey - ay) ^ 2 > 0 THEN
      least(greatest(((x - ax) * (ex - ax) + (y - ay) * (ey - ay)) / ((ex - ax) ^ 2 + (ey - ay) ^ 2), 0.0), 1.0)
    ELSE 0.0 END AS t
  FROM p CROSS JOIN seg),
d AS (SELECT *, sqrt((x - (ax + t * (ex - ax))) ^ 2 + (y - (ay + t * (ey - ay))) ^ 2) AS dist FROM c)
SELECT ts, robot_id, run_id, arg_min(id, (dist, seq)) AS edge_id, arg_min(t, (dist, seq)) AS t, min(dist) AS dist
FROM d GROUP BY rid, ts, robot_id, run_id
"""
MISSION_LEGS_SQL = """
WITH s AS (
  SELECT m.run_id, m.robot_id, r.start_node, m.goal_sequence FROM missions m
  LEFT JOIN fleet_roster r ON r.run_id IS NOT DISTINCT FROM m.run_id AND r.robot_id = m.robot_id),
steps AS (SELECT run_id, robot_id, 0 AS pos, start_node AS node FROM s
          UNION ALL SELECT run_id, robot_id, generate_subscripts(goal_sequence, 1) AS pos, unnest(goal_sequence) FROM s),
k AS (SELECT steps.*, n.x, n.y FROM steps JOIN road_nodes n ON n.id = steps.node),
l AS (SELECT *, lead(node) OVER w AS to_node, lead(x) OVER w AS x2, lead(y) OVER w AS y2,
             row_number() OVER w AS leg_no FROM k WINDOW w AS (PARTITION BY run_id, robot_id ORDER BY pos))
SELECT run_id, robot_id, CAST(leg_no AS INTEGER) AS leg_no, node AS from_node, to_node, atan2(y2 - y, x2 - x) AS heading,
       sqrt((x2 - x) ^ 2 + (y2 - y) ^ 2) AS distance, greatest(60.0, sqrt((x2 - x) ^ 2 + (y2 - y) ^ 2) / 0.15 + 20) AS budget_s
FROM l WHERE to_node IS NOT NULL
"""


def routable_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.routable_graph(t.road_nodes, t.road_edges)


def shortest_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.shortest_distances(t.road_nodes, t.road_edges)


def snap_to_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.snap_to_node(t.telemetry, t.road_nodes)


def snap_to_edge(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.snap_to_edge(t.telemetry, t.road_nodes, t.road_edges)


def distance_to_goal(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.distance_to_goal(t.telemetry, t.road_nodes, t.road_edges)


def mission_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.mission_legs(t.missions, t.fleet_roster, t.road_nodes)
