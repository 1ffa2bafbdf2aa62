"""Jobs for health alerting, fleet views, forecast views and broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import fleet as FL
from fleetlens.operators import health as HE
from fleetlens.operators import predictions as PR
from fleetlens.sources import messages as MS
from fleetlens.sources.tables import Tables, scratch_dir

_BREACH = (
    "(coalesce(NOT isnan(motor_temp) AND motor_temp > 55, false) "
    "OR coalesce(NOT isnan(motor_current) AND motor_current > 2.5, false) "
    "OR coalesce(NOT isnan(battery_pct) AND battery_pct < 20, false))"
)
_REASONS = (
    "list_filter([CASE WHEN NOT isnan(motor_temp) AND motor_temp > 55 THEN 'motor_temp' END, "
    "CASE WHEN NOT isnan(motor_current) AND motor_current > 2.5 THEN 'motor_current' END, "
    "CASE WHEN NOT isnan(battery_pct) AND battery_pct < 20 THEN 'battery_pct' END], lambda x: x IS NOT NULL)"
)
_FEED = (
    "ts, robot_id, run_id, x, y, theta, v_lin, v_ang, battery_pct, motor_current, motor_temp, "
    "min_obstacle_dist, task_state, current_edge, goal_node"
)

HEALTH_ALERTS_SQL = f"""
SELECT 'health' AS type, ts, robot_id, run_id, reasons AS threshold_reasons, motor_temp, motor_current, battery_pct
FROM (SELECT *, {_REASONS} AS reasons FROM telemetry) WHERE len(reasons) > 0
"""
FLEET_STATE_FEED_SQL = f"SELECT {_FEED}, {_BREACH} AS health_anomaly FROM telemetry"
ROUTE_ALERTS_SQL = """
SELECT type, ts, robot_id, run_id, 'remediation' AS route FROM anomalies
  WHERE type = 'health' AND coalesce(len(threshold_reasons), 0) > 0
UNION ALL SELECT type, ts, robot_id, run_id, 'remediation' FROM anomalies WHERE type = 'early_warning'
UNION ALL SELECT type, ts, robot_id, run_id, 'feed' FROM anomalies WHERE type = 'early_warning'
UNION ALL SELECT type, ts, robot_id, run_id, 'feed' FROM anomalies WHERE type IN ('livelock', 'deadlock')
"""
FLEET_MIX_SQL = """
SELECT count(*) FILTER (WHERE coalesce(regexp_full_match(robot_id, 'R[0-9]+'), false)) AS physical,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(robot_id, 'R[0-9]+'), false)) AS synthetic
FROM (SELECT DISTINCT run_id, robot_id FROM telemetry)
"""
EXTRAPOLATE_AS_OF_MS = 1773000000000
EXTRAPOLATE_POSE_SQL = f"""
SELECT ts, robot_id, run_id,
  CASE WHEN k THEN x + v_lin * cos(theta) * dt END AS x_at,
  CASE WHEN k THEN y + v_lin * sin(theta) * dt END AS y_at,
  CASE WHEN k THEN theta + coalesce(v_ang, 0) * dt END AS theta_at
FROM (SELECT *, least(greatest(({EXTRAPOLATE_AS_OF_MS} - ts) / 1000.0, 0.0), 3.0) AS dt,
             x IS NOT NULL AND y IS NOT NULL AND theta IS NOT NULL AND v_lin IS NOT NULL AS k FROM telemetry)
"""
FLEET_SNAPSHOT_SQL = f"""
WITH a AS (SELECT max(ts) AS as_of FROM telemetry),
latest AS (
  SELECT t.*, row_number() OVER (PARTITION BY run_id, robot_id
    ORDER BY ts DESC, motor_temp DESC NULLS LAST, motor_current DESC NULLS LAST, x DESC NULLS LAST, y DESC NULLS LAST,
      theta DESC NULLS LAST, v_lin DESC NULLS LAST, v_ang DESC NULLS LAST, battery_pct DESC NULLS LAST,
      min_obstacle_dist DESC NULLS LAST, task_state DESC NULLS LAST, current_edge DESC NULLS LAST, goal_node DESC NULLS LAST) AS rn
  FROM telemetry t, a WHERE ts <= a.as_of),
act AS (
  SELECT run_id, robot_id, arg_max(action, ts) AS last_action FROM operator_actions, a WHERE ts <= a.as_of
  GROUP BY run_id, robot_id)
SELECT {', '.join('l.' + c.strip() for c in _FEED.split(','))}
FROM latest l CROSS JOIN a LEFT JOIN act ON l.run_id IS NOT DISTINCT FROM act.run_id AND l.robot_id = act.robot_id
WHERE l.rn = 1 AND l.ts >= a.as_of - 15000 AND coalesce(act.last_action <> 'decommission', true)
"""
RESERVE_ROSTER_SQL = """
SELECT r.run_id, r.robot_id, r.seq, CAST(row_number() OVER (PARTITION BY r.run_id ORDER BY r.seq, r.robot_id) AS INTEGER) AS rank
FROM fleet_roster r WHERE NOT EXISTS (
  SELECT 1 FROM missions m WHERE m.run_id IS NOT DISTINCT FROM r.run_id AND m.robot_id = r.robot_id)
"""
LATEST_PREDICTIONS_SQL = """
WITH newest AS (SELECT arg_max(run_id, (predicted_at_ts, coalesce(run_id, ''))) AS run FROM predictions
                WHERE predicted_at_ts = (SELECT max(predicted_at_ts) FROM predictions)),
q AS (SELECT DISTINCT p.* FROM predictions p, newest WHERE p.run_id IS NOT DISTINCT FROM newest.run OR p.run_id IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY robot_id, channel
        ORDER BY predicted_at_ts DESC, (run_id IS NOT NULL) DESC, lead_time_s) AS rn FROM q)
SELECT predicted_at_ts, robot_id, run_id, channel, current_value, slope_per_min, critical_threshold,
       predicted_crossing_ts, lead_time_s, n_points, model
FROM r WHERE rn = 1 ORDER BY lead_time_s, robot_id, channel
"""
RECENT_MESSAGES_PER_TOPIC_SQL = """
SELECT topic, partition, "offset", key, value, broker_ts, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY broker_ts DESC, partition DESC, "offset" DESC) AS INTEGER) AS rank
  FROM topic_records) WHERE rank <= 50
"""
ENCODE_ALERT_MESSAGES_COLUMNS = ("key", "value")


def health_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HE.health_alerts(Tables(spark, tables_dir).telemetry)


def fleet_state_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HE.fleet_state_feed(Tables(spark, tables_dir).telemetry)


def route_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HE.route_alerts(Tables(spark, tables_dir).anomalies)


def fleet_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.fleet_mix(Tables(spark, tables_dir).telemetry)


def extrapolate_pose(spark: SparkSession, tables_dir: str, as_of_ms: int = EXTRAPOLATE_AS_OF_MS) -> DataFrame:
    return FL.extrapolate_pose(Tables(spark, tables_dir).telemetry, as_of_ms)


def fleet_snapshot(spark: SparkSession, tables_dir: str, as_of_ms: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return FL.fleet_snapshot(t.telemetry, t.operator_actions, as_of_ms)


def service_status(spark: SparkSession, tables_dir: str, as_of_ms: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    snap = FL.fleet_snapshot(t.telemetry, t.operator_actions, as_of_ms)
    return FL.service_status(snap, t.fleet_roster, t.missions, t.road_nodes)


def reserve_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return FL.reserve_roster(t.fleet_roster, t.missions)


def active_alerts(spark: SparkSession, tables_dir: str, as_of_ms: int | None = None, ttl_s: float = 8.0) -> DataFrame:
    """Robots under a lock alert in the ``ttl_s`` seconds up to ``as_of_ms``, by default the latest alert's end."""
    as_of = None if as_of_ms is None else F.timestamp_millis(F.lit(as_of_ms))
    return FL.active_alerts(Tables(spark, tables_dir).anomalies, as_of, ttl_s)


def latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.latest_predictions(Tables(spark, tables_dir).predictions)


def risk_board(spark: SparkSession, tables_dir: str, as_of_ms: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return PR.risk_board(t.predictions, t.anomalies, as_of_ms)


def decode_messages(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Classify every broker record; with ``quarantine_path``, also store the bad ones."""
    records = Tables(spark, tables_dir).topic_records
    decoded = MS.decode_messages(records)
    if quarantine_path:
        bad = decoded.filter(F.col("status") != "ok").join(records, ["topic", "partition", "offset"])
        bad.write.mode("append").parquet(quarantine_path)
    return decoded


def encode_alert_messages(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Alerts as keyed JSON messages; with ``out_path``, also written as files."""
    msgs = MS.encode_messages(Tables(spark, tables_dir).anomalies, key="robot_id")
    if out_path:
        msgs.write.mode("append").parquet(out_path)
    return msgs


def check_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return MS.check_contract(t.topic_records, t.telemetry, t.injected_faults)


def recent_messages_per_topic(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return MS.recent_per_topic(Tables(spark, tables_dir).topic_records, k)


def quarantine_dir(spark: SparkSession) -> str:
    return scratch_dir(spark, "quarantine")


def throttle_messages(spark: SparkSession, tables_dir: str, gap_ms: int = 200) -> DataFrame:
    """Each topic's broker records thinned to at most one per ``gap_ms``, greedily in
    (broker_ts, partition, offset) order."""
    from fleetlens.operators import throttle as TH

    return TH.throttle_messages(Tables(spark, tables_dir).topic_records, gap_us=1000 * gap_ms)
