"""Detector jobs over archived ticks, and the union of all alerts in the archive schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import detect as D
from fleetlens.operators import graph as G
from fleetlens.operators import health as HE
from fleetlens.sources.tables import Tables, scratch_dir

DETECT_DEADLOCKS_SQL = """
WITH b AS (SELECT * FROM telemetry WHERE task_state = 'blocked' AND current_edge IS NOT NULL),
w AS (SELECT (ts // 10000) * 10000 AS ws, * FROM b
      UNION ALL SELECT (ts // 10000) * 10000 - 10000 AS ws, * FROM b)
SELECT 'deadlock' AS type, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 20000) * 1000) AS window_end,
       run_id, current_edge, list_sort(list(DISTINCT robot_id)) AS robots
FROM w GROUP BY ws, run_id, current_edge HAVING count(DISTINCT robot_id) >= 2
"""

_SOFT = {"motor_temp": ("> 45", "max", 55.0), "motor_current": ("> 2.0", "max", 2.5), "battery_pct": ("< 30", "min", 20.0)}


def _warning_sql() -> str:
    cross = {c: f"(NOT isnan({c}) AND {c} {op})" for c, (op, _, _) in _SOFT.items()}
    per_ts = ", ".join(
        f"count(*) FILTER (WHERE {cross[c]}) AS cnt_{c}, {agg}({c}) FILTER (WHERE {cross[c]}) AS best_{c}"
        for c, (_, agg, _) in _SOFT.items()
    )
    trailing = ", ".join(
        f"sum(cnt_{c}) OVER (PARTITION BY run_id, robot_id ORDER BY ts RANGE BETWEEN 60000 PRECEDING AND CURRENT ROW) AS n_{c}"
        for c in _SOFT
    )
    longs = " UNION ALL ".join(
        f"SELECT run_id, robot_id, ts, '{c}' AS channel, CAST(n_{c} AS INTEGER) AS n, best_{c} AS best, {hard} AS hard, gap FROM w"
        for c, (_, _, hard) in _SOFT.items()
    )
    return f"""
WITH d AS (SELECT DISTINCT * FROM telemetry WHERE ts IS NOT NULL),
i AS (SELECT run_id, robot_id, ts, {per_ts} FROM d GROUP BY run_id, robot_id, ts),
w AS (SELECT *, {trailing},
        coalesce(ts - lag(ts) OVER (PARTITION BY run_id, robot_id ORDER BY ts) > 90000, true) AS gap FROM i),
l AS ({longs}),
e AS (SELECT *, sum(CASE WHEN gap OR n = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY run_id, robot_id, channel ORDER BY ts) AS episode FROM l),
f AS (SELECT *, row_number() OVER (PARTITION BY run_id, robot_id, channel, episode ORDER BY ts) AS rn FROM e WHERE n >= 3)
SELECT 'early_warning' AS type, ts, robot_id, run_id, channel, best AS current_value, hard AS critical_threshold,
       n AS n_crossings, 60.0 AS lead_time_s FROM f WHERE rn = 1
"""


DETECT_EARLY_WARNINGS_SQL = _warning_sql()

ANOMALY_COLUMNS = (
    ("type", "string"), ("ts", "bigint"), ("robot_id", "string"), ("run_id", "string"),
    ("threshold_reasons", "array<string>"), ("if_anomaly", "int"), ("motor_temp", "double"),
    ("motor_current", "double"), ("battery_pct", "double"), ("window_start", "timestamp"),
    ("window_end", "timestamp"), ("min_dist", "double"), ("max_dist", "double"), ("stall_duration_s", "double"),
    ("n_msgs", "bigint"), ("current_edge", "string"), ("robots", "array<string>"), ("channel", "string"),
    ("current_value", "double"), ("critical_threshold", "double"), ("lead_time_s", "double"), ("n_crossings", "int"),
)


def to_anomaly_schema(df: DataFrame) -> DataFrame:
    """Project alerts of any kind onto the shared archive schema; other kinds' columns are null."""
    cols = []
    for name, kind in ANOMALY_COLUMNS:
        src = F.col(name) if name in df.columns else F.lit(None)
        cols.append(src.cast(kind).alias(name))
    return df.select(*cols)


def detect_deadlocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.detect_deadlocks(Tables(spark, tables_dir).telemetry)


def detect_early_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.detect_early_warnings(Tables(spark, tables_dir).telemetry)


def detect_livelocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.detect_livelocks(t.telemetry, t.road_nodes, t.road_edges)


def unify_anomalies(*alerts: DataFrame) -> DataFrame:
    """Union all of alert tables of any kinds, in the archive schema."""
    out = None
    for a in alerts:
        a = to_anomaly_schema(a)
        out = a if out is None else out.unionByName(a)
    return out


def detect_all_anomalies(spark: SparkSession, tables_dir: str, archive_path: str | None = None) -> DataFrame:
    """Run the four detectors over the same ticks and unite their alerts.

    With ``archive_path`` the alerts are also appended there, partitioned by type.
    """
    t = Tables(spark, tables_dir)
    out = all_anomalies(t.telemetry, t.road_nodes, t.road_edges)
    if archive_path:
        out.write.mode("append").partitionBy("type").parquet(archive_path)
    return out


def all_anomalies(tel: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Health alerts, early warnings, livelocks and deadlocks of ``tel`` in one table."""
    dist = G.shortest_distances(nodes, edges, targets=G.goal_targets(tel, nodes))
    health = HE.health_alerts(tel).withColumn("if_anomaly", F.lit(0))
    return unify_anomalies(
        health, D.detect_early_warnings(tel), D.detect_livelocks(tel, nodes, edges, dist), D.detect_deadlocks(tel)
    )


def archive_dir(spark: SparkSession) -> str:
    return scratch_dir(spark, "anomalies")
