"""Remediation: one command per alert episode, robot service lifecycles, reserve hand-off.

Alerts of a robot can be as many as its ticks, so episodes are numbered with the chunked
running count of operator actions, and the latching first alert of each episode is a
``groupBy`` with ``min_by`` (partially aggregated before the shuffle). Lifecycle events
and reserve requests are one row per command or action, a few per robot, so plain windows
over them are cheap. Reserve hand-off is greedy in request order within a run, so each
run's requests and candidate reserves (bounded by the fleet size, not by ticks) are
decided together in one ``applyInPandas`` group.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fleetlens.functions.columns import ROBOT_KEY
from fleetlens.functions.rules import DEFAULT_RULES, any_breach
from fleetlens.functions.scans import keyed_running
from fleetlens.operators.fleet import is_physical

REPAIR_NODE = "REPAIR-1"
RESERVE_NODE = "RESERVE-1"
RELEASING_ACTIONS = ("return_to_service", "decommission")
FRESH_MS = 15_000


def command_of_alert() -> Column:
    """What an alert calls for: hard breaches freeze the robot, early warnings send it to
    repair, others call for nothing (null)."""
    hard = (F.col("type") == "health") & F.coalesce(F.size("threshold_reasons") > 0, F.lit(False))
    return F.when(hard, "freeze").when(F.col("type") == "early_warning", "go_to_repair")


def actionable(anomalies: DataFrame) -> DataFrame:
    """Alerts of physical robots that call for a command."""
    cmd = command_of_alert()
    return anomalies.filter(is_physical(F.col("robot_id")) & F.col("ts").isNotNull() & cmd.isNotNull()).select(
        *ROBOT_KEY, "ts", cmd.alias("command")
    )


def remediation_commands(anomalies: DataFrame, actions: DataFrame) -> DataFrame:
    """The first actionable alert of each episode, split by operator releases; freeze wins
    ties in ts."""
    alerts = actionable(anomalies).withColumn("_kind", F.lit(0)).withColumn("_act", F.lit(0))
    rel = (
        actions.filter(F.col("action").isin(*RELEASING_ACTIONS) & is_physical(F.col("robot_id")))
        .select(*ROBOT_KEY, "ts", F.lit(None).cast("string").alias("command"))
        .withColumn("_kind", F.lit(1))
        .withColumn("_act", F.lit(1))
    )
    # an alert at the very ts of a release still belongs to the episode it ends
    both = alerts.unionByName(rel)
    counted = keyed_running(both, list(ROBOT_KEY), ["ts", "_kind"], {"_episode": ("sum", F.col("_act"))}, peers=True)
    alerts_only = counted.filter(F.col("_kind") == 0)
    rank = F.when(F.col("command") == "freeze", 0).otherwise(1)
    first = alerts_only.groupBy(*ROBOT_KEY, "_episode").agg(
        F.min_by(F.struct("ts", "command"), F.struct("ts", rank.alias("r"))).alias("c")
    )
    return first.select(
        *ROBOT_KEY,
        F.col("c.ts").alias("ts"),
        F.col("c.command").alias("command"),
        F.when(F.col("c.command") == "go_to_repair", F.lit(REPAIR_NODE)).cast("string").alias("target_node"),
    )


def robot_lifecycle(commands: DataFrame, actions: DataFrame) -> DataFrame:
    """State after every command and operator action of each physical robot."""
    cmd = commands.select(*ROBOT_KEY, "ts", F.col("command").alias("event"), F.lit(1).alias("_order"))
    act = (
        actions.filter(is_physical(F.col("robot_id")))
        .select(*ROBOT_KEY, "ts", F.col("action").alias("event"))
        .distinct()
        .withColumn("_order", F.lit(0))
    )
    ev = cmd.unionByName(act)
    w = Window.partitionBy(*ROBOT_KEY).orderBy("ts", "_order", "event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hidden = F.max((F.col("event") == "decommission").cast("int")).over(w) == 1
    latched = F.col("_order") == 1
    target = (
        F.when(F.col("event") == "go_to_repair", F.lit(REPAIR_NODE))
        .when(F.col("event") == "return_to_service", F.lit(RESERVE_NODE))
    )
    return ev.select(
        *ROBOT_KEY, "ts", "event", latched.alias("latched"), hidden.alias("hidden"), target.cast("string").alias("target_node")
    )


_ASSIGN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("robot_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("reserve_robot_id", T.StringType()),
    ]
)


def _assign(pdf: pd.DataFrame) -> pd.DataFrame:
    """Greedy hand-off in one run: requests in (ts, robot) order take the first eligible
    reserve in roster order that no earlier request of the run has taken."""
    req = pdf[pdf["_row"] == "request"].drop_duplicates(["robot_id", "ts"]).sort_values(["ts", "robot_id"])
    cand = pdf[pdf["_row"] == "candidate"]
    taken: set[str] = set()
    out = []
    for r in req.itertuples(index=False):
        ok = cand[(cand["robot_id"] == r.robot_id) & (cand["ts"] == r.ts)].sort_values("_seq")
        pick = None
        for c in ok.itertuples(index=False):
            if c.reserve_robot_id not in taken:
                pick = c.reserve_robot_id
                break
        if pick is not None:
            taken.add(pick)
        out.append((r.run_id, r.robot_id, int(r.ts), pick))
    return pd.DataFrame(out, columns=["run_id", "robot_id", "ts", "reserve_robot_id"])


def assign_reserves(
    commands: DataFrame,
    actions: DataFrame,
    roster: DataFrame,
    missions: DataFrame,
    telemetry: DataFrame,
    rules=DEFAULT_RULES,
) -> DataFrame:
    """Per go-to-repair command of a robot with a mission, the reserve that takes over its
    goal sequence, or nulls when no reserve is eligible."""
    mission = missions.select(*ROBOT_KEY, "goal_sequence").dropDuplicates(list(ROBOT_KEY))
    req = commands.filter(F.col("command") == "go_to_repair").select(*ROBOT_KEY, "ts")
    has_mission = mission.select(*[F.col(k).alias(f"_m_{k}") for k in ROBOT_KEY])
    req = req.join(
        has_mission, F.col("run_id").eqNullSafe(F.col("_m_run_id")) & (F.col("robot_id") == F.col("_m_robot_id")), "left_semi"
    )
    with_mission = mission.select(*[F.col(k).alias(f"_w_{k}") for k in ROBOT_KEY])
    reserves = roster.select(*ROBOT_KEY, "seq").dropDuplicates(list(ROBOT_KEY)).join(
        with_mission,
        F.col("run_id").eqNullSafe(F.col("_w_run_id")) & (F.col("robot_id") == F.col("_w_robot_id")),
        "left_anti",
    )
    # every (request, reserve) pair of a run: requests and reserves are few per run
    pairs = req.join(
        reserves.select(F.col("run_id").alias("_r_run"), F.col("robot_id").alias("reserve_robot_id"), F.col("seq").alias("_seq")),
        F.col("run_id").eqNullSafe(F.col("_r_run")),
    ).drop("_r_run")
    # a reserve with any command, or decommissioned, at or before the request is out
    blockers = commands.select(*ROBOT_KEY, "ts").unionByName(
        actions.filter(F.col("action") == "decommission").select(*ROBOT_KEY, "ts")
    ).groupBy(*[F.col(k).alias(f"_b_{k}") for k in ROBOT_KEY]).agg(F.min("ts").alias("_b_first"))
    pairs = pairs.join(
        blockers,
        F.col("run_id").eqNullSafe(F.col("_b_run_id")) & (F.col("reserve_robot_id") == F.col("_b_robot_id")),
        "left",
    ).filter(F.col("_b_first").isNull() | (F.col("_b_first") > F.col("ts")))
    # the reserve's latest tick at or before the request: only the last 15 s can qualify
    tel = telemetry.select(
        F.col("run_id").alias("_t_run"), F.col("robot_id").alias("_t_robot"), F.col("ts").alias("_t_ts"),
        any_breach(rules).alias("_t_breach"),
    )
    near = pairs.join(
        tel,
        F.col("run_id").eqNullSafe(F.col("_t_run")) & (F.col("reserve_robot_id") == F.col("_t_robot"))
        & (F.col("_t_ts") <= F.col("ts")) & (F.col("_t_ts") >= F.col("ts") - FRESH_MS),
    )
    latest = near.groupBy(*ROBOT_KEY, "ts", "reserve_robot_id", "_seq").agg(
        F.max_by("_t_breach", F.struct("_t_ts", F.col("_t_breach").cast("int"))).alias("_breach")
    )
    cand = latest.filter(~F.coalesce(F.col("_breach"), F.lit(False))).select(
        *ROBOT_KEY, "ts", "reserve_robot_id", "_seq", F.lit("candidate").alias("_row")
    )
    rows = req.select(*ROBOT_KEY, "ts", F.lit(None).cast("string").alias("reserve_robot_id"),
                      F.lit(None).cast("int").alias("_seq"), F.lit("request").alias("_row")).unionByName(cand)
    picked = rows.groupBy("run_id").applyInPandas(_assign, _ASSIGN_SCHEMA)
    goals = mission.select(*[F.col(k).alias(f"_g_{k}") for k in ROBOT_KEY], "goal_sequence")
    out = picked.join(goals, F.col("run_id").eqNullSafe(F.col("_g_run_id")) & (F.col("robot_id") == F.col("_g_robot_id")), "left")
    return out.select(
        *ROBOT_KEY, "ts", "reserve_robot_id",
        F.when(F.col("reserve_robot_id").isNotNull(), F.col("goal_sequence")).alias("goal_sequence"),
    )


def remediation_report(
    commands: DataFrame, actions: DataFrame, handed_over: DataFrame, telemetry: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Every command with its release, the departure for repair, the reserve that took over
    (``handed_over``, from ``assign_reserves``) and the time out of service.

    Both following events are running maxima backwards in time, so they are found however many
    readings lie between and however many a robot has.
    """
    keys = list(ROBOT_KEY)
    repair = nodes.where("kind = 'repair'").select(F.col("id").alias("goal_node"))
    heading = telemetry.where("ts is not null").join(repair, "goal_node", "left_semi").select(*keys, "ts").distinct()
    # among actions of one instant, decommission counts
    released = actions.groupBy(*keys, "ts").agg(F.max_by("action", F.struct(F.col("action") == "decommission", "action")).alias("action"))
    events = (
        commands.select(*keys, "ts", "command")
        .unionByName(released.withColumn("release", F.struct((-F.col("ts")).alias("back"), "action")), allowMissingColumns=True)
        .unionByName(heading.withColumn("heading", -F.col("ts")), allowMissingColumns=True)
        .withColumns({"back": -F.col("ts"), "is_command": F.col("command").isNotNull().cast("int")})
    )
    # the nearest event is the last one met, as times only fall
    nearest = {"next_release": ("max", F.col("release")), "next_heading": ("max", F.col("heading"))}
    rows = keyed_running(events, keys, ["back", "is_command"], nearest, peers=True).where("is_command = 1")
    released_ts, heading_ts = -F.col("next_release.back"), -F.col("next_heading")
    left = (F.col("command") == "go_to_repair") & (heading_ts <= F.coalesce(released_ts, heading_ts))
    rows = rows.select(
        *keys, "ts", "command", F.when(left, heading_ts).alias("repair_ts"), released_ts.alias("released_ts"),
        F.col("next_release.action").alias("released_by"),
    )
    taken = handed_over.select(*[F.col(c).alias(f"_{c}") for c in (*keys, "ts")], "reserve_robot_id").distinct()
    same = F.col("run_id").eqNullSafe(F.col("_run_id")) & (F.col("robot_id") == F.col("_robot_id")) & (F.col("ts") == F.col("_ts"))
    return rows.join(taken, same, "left").select(
        *keys, "ts", "command", "repair_ts", "reserve_robot_id", "released_ts", "released_by",
        ((F.col("released_ts") - F.col("ts")) / 1000.0).alias("out_of_service_s"),
    )
