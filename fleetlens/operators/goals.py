"""Navigation goals of robots: how each ended and whether it took longer than it should."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import ROBOT_KEY, clean
from fleetlens.functions.scans import keyed_previous

LEAST_BUDGET_S, SLOW_M_PER_S, START_UP_S = 60.0, 0.15, 20.0


def goal_results(feed: DataFrame, roster: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per robot key and instant at which a goal was sent.

    A goal ends with the robot's next result, or is replaced by its next goal. Its time budget is
    that of a slow drive from the goal before, or from the robot's starting node. Of goals sent at
    one instant that with the smallest node, x and y counts, nulls last.
    """
    is_goal = F.col("feed") == "goal"
    x, y, node = clean("goal.x"), clean("goal.y"), F.col("goal.node")
    goal = F.struct(node.isNull().alias("no_node"), node.alias("node"), x.isNull().alias("no_x"), x.alias("x"), y.isNull().alias("no_y"), y.alias("y"))
    events = feed.where(F.col("feed").isin("goal", "result")).groupBy(*ROBOT_KEY, "ts").agg(
        F.min(F.when(is_goal, goal)).alias("goal"),
        F.count_if(~is_goal).alias("n_results"),
        F.min(F.when(~is_goal, F.col("result.status"))).alias("status"),
    )
    # backwards in time, the row before is the event that comes next
    ended = F.struct("ts", F.when(F.col("n_results") > 0, F.col("status")).otherwise("replaced").alias("outcome"))
    events = keyed_previous(events.withColumn("back", -F.col("ts")), list(ROBOT_KEY), ["back"], ended, "next")
    goals = keyed_previous(events.where("goal is not null"), list(ROBOT_KEY), ["ts"], F.struct("goal.x", "goal.y"), "before")
    starts = roster.groupBy(*[F.col(k).alias(f"_{k}") for k in ROBOT_KEY]).agg(F.min_by("start_node", "seq").alias("id"))
    starts = starts.join(nodes.select("id", F.struct(clean("x").alias("x"), clean("y").alias("y")).alias("start")), "id")
    goals = goals.join(starts, F.col("run_id").eqNullSafe(F.col("_run_id")) & (F.col("robot_id") == F.col("_robot_id")), "left")
    origin = F.when(F.col("before").isNull(), F.col("start")).otherwise(F.col("before"))
    distance = F.hypot(F.col("goal.x") - origin["x"], F.col("goal.y") - origin["y"])
    budget = F.when(distance.isNotNull(), F.greatest(F.lit(LEAST_BUDGET_S), distance / SLOW_M_PER_S + START_UP_S))
    duration = (F.col("next.ts") - F.col("ts")) / 1000.0
    return goals.select(
        *ROBOT_KEY, F.col("ts").alias("sent_ts"), F.col("goal.node").alias("goal_node"), F.col("next.outcome").alias("outcome"),
        F.col("next.ts").alias("end_ts"), duration.alias("duration_s"), budget.alias("budget_s"), (duration > budget).alias("late"),
    )
