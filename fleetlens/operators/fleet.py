"""Views of the fleet: mix, projected poses, the current snapshot and service status.

The snapshot is one aggregate per robot key: ``max`` over a struct ordered by
(ts, motor_temp, motor_current) picks the latest tick with a fixed tie-break, and it is
computed with partial aggregation, so a robot with many ticks never forms one big group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import ROBOT_KEY, key_match, utc_text_to_timestamp
from fleetlens.functions.rules import DEFAULT_RULES, any_breach
from fleetlens.operators.health import FEED_COLUMNS

PHYSICAL_ID = r"^R[0-9]+$"


def is_physical(robot_id: Column) -> Column:
    return F.coalesce(robot_id.rlike(PHYSICAL_ID), F.lit(False))


def fleet_mix(telemetry: DataFrame) -> DataFrame:
    robots = telemetry.select(*ROBOT_KEY).distinct()
    phys = is_physical(F.col("robot_id"))
    return robots.agg(
        F.count_if(phys).alias("physical"), F.count_if(~phys).alias("synthetic")
    )


def extrapolate_pose(telemetry: DataFrame, as_of_ms: int | Column, max_s: float = 3.0) -> DataFrame:
    """Dead-reckon each pose forward to ``as_of`` for at most ``max_s`` seconds."""
    as_of = as_of_ms if isinstance(as_of_ms, Column) else F.lit(as_of_ms)
    dt = F.least(F.greatest((as_of - F.col("ts")) / 1000.0, F.lit(0.0)), F.lit(max_s))
    known = (
        F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("theta").isNotNull() & F.col("v_lin").isNotNull()
        & F.col("ts").isNotNull()
    )
    w = F.coalesce(F.col("v_ang"), F.lit(0.0))
    return telemetry.select(
        "ts", "robot_id", "run_id",
        F.when(known, F.col("x") + F.col("v_lin") * F.cos("theta") * dt).alias("x_at"),
        F.when(known, F.col("y") + F.col("v_lin") * F.sin("theta") * dt).alias("y_at"),
        F.when(known, F.col("theta") + w * dt).alias("theta_at"),
    )


def latest_per_robot(telemetry: DataFrame, as_of: Column, columns=FEED_COLUMNS) -> DataFrame:
    """Latest tick at or before ``as_of`` per robot key; ties to the larger temperature,
    then current."""
    order = ["ts", "motor_temp", "motor_current"]
    rest = [c for c in columns if c not in order + list(ROBOT_KEY)]
    picked = (
        telemetry.filter(F.col("ts") <= as_of)
        .groupBy(*ROBOT_KEY)
        .agg(F.max(F.struct(*order, *rest)).alias("_s"))
    )
    return picked.select(*[F.col(f"_s.{c}").alias(c) if c not in ROBOT_KEY else F.col(c) for c in columns])


def latest_action(actions: DataFrame, as_of: Column) -> DataFrame:
    return (
        actions.filter(F.col("ts") <= as_of)
        .groupBy(*ROBOT_KEY)
        .agg(F.max_by("action", F.struct("ts", "action")).alias("last_action"))
    )


def fleet_snapshot(
    telemetry: DataFrame, actions: DataFrame, as_of_ms: int | None = None, ttl_s: float = 15.0
) -> DataFrame:
    """The fleet at an instant: each robot's latest tick, hiding robots silent for over
    ``ttl_s`` and robots whose last operator action was a decommission."""
    as_of = F.lit(as_of_ms) if as_of_ms is not None else telemetry.select(F.max("ts")).scalar()
    # older ticks can't be a live robot's latest, so the scan may skip them
    recent = telemetry.filter(F.col("ts") >= as_of - F.lit(int(ttl_s * 1000)))
    live = latest_per_robot(recent, as_of)
    last = latest_action(actions, as_of)
    out = live.join(last, key_match(live, last), "left").filter(
        F.coalesce(last["last_action"] != "decommission", F.lit(True))
    )
    return out.select(*[live[c] for c in FEED_COLUMNS])


def reserve_roster(roster: DataFrame, missions: DataFrame) -> DataFrame:
    """Roster robots of each run without a mission, ranked in roster order."""
    m = missions.select(*ROBOT_KEY)
    reserves = roster.join(m, key_match(roster, m), "left_anti")
    w = Window.partitionBy("run_id").orderBy("seq", "robot_id")
    return reserves.select("run_id", "robot_id", "seq", F.row_number().over(w).cast("int").alias("rank"))


def service_status(
    snapshot: DataFrame, roster: DataFrame, missions: DataFrame, nodes: DataFrame, rules=DEFAULT_RULES
) -> DataFrame:
    """First match wins: in repair, returned, failed, standby, in service."""
    kinds = nodes.select(F.col("id").alias("_node"), F.col("kind").alias("_kind"))
    reserves = reserve_roster(roster, missions).select(
        F.col("run_id").alias("_r_run"), F.col("robot_id").alias("_r_robot"), F.lit(True).alias("_reserve")
    )
    s = snapshot.join(kinds, snapshot["goal_node"] == kinds["_node"], "left")
    s = s.join(
        reserves,
        s["run_id"].eqNullSafe(reserves["_r_run"]) & (s["robot_id"] == reserves["_r_robot"]),
        "left",
    )
    status = (
        F.when(F.col("_kind") == "repair", "in_repair")
        .when(F.col("_kind") == "reserve", "returned")
        .when(any_breach(rules), "failed")
        .when(F.col("goal_node").isNull() & F.coalesce(F.col("_reserve"), F.lit(False)), "standby")
        .otherwise("in_service")
    )
    return s.select("run_id", "robot_id", status.alias("status"))


def active_alerts(anomalies: DataFrame, as_of: Column | None = None, ttl_s: float = 8.0) -> DataFrame:
    """Robots under a livelock or deadlock alert whose window ended in the last ``ttl_s``
    seconds before ``as_of``; the latest alert per robot wins, a deadlock before a
    livelock at the same time, then the smaller edge."""
    locks = anomalies.filter(F.col("type").isin("livelock", "deadlock")).withColumn(
        "_end", utc_text_to_timestamp("window_end")
    )
    if as_of is None:
        as_of = locks.select(F.max("_end")).scalar()
    window_start = as_of - F.expr(f"INTERVAL {int(ttl_s * 1000)} MILLISECONDS")
    recent = locks.filter((F.col("_end") >= window_start) & (F.col("_end") <= as_of))
    members = F.when(F.col("type") == "livelock", F.array("robot_id")).otherwise(
        F.coalesce("robots", F.array().cast("array<string>"))
    )
    per_robot = recent.select(
        "run_id", F.explode(members).alias("robot"), "type", "current_edge", "_end"
    ).filter(F.col("robot").isNotNull())
    # only alerts of the last few seconds reach this window, so each group is tiny
    w = Window.partitionBy("run_id", "robot").orderBy(
        F.desc("_end"), F.desc(F.col("type") == "deadlock"), F.asc_nulls_last("current_edge")
    )
    ranked = per_robot.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return ranked.select(
        "run_id", F.col("robot").alias("robot_id"), "type", "current_edge", F.col("_end").alias("window_end")
    )
