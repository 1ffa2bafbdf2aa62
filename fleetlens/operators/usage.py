"""How robots use their time and the roads.

Both views follow each robot from one reading to the next. Robots are cut into hours that see a
little beyond their border, so a robot with much of the data is worked on in many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import ROBOT_KEY, clean
from fleetlens.functions.scans import DEFAULT_CHUNK_MS, keyed_running, with_halo

SILENCE_MS = 15_000  # a longer gap between two readings ends what the robot was doing
DAY_MS = 86_400_000
STATES = ("moving", "idle", "blocked", "charging")


def edge_visits(telemetry: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """(run_id, robot_id, edge_id, start, end): unbroken stays of a robot on one edge."""
    rows = telemetry.where("ts is not null").groupBy(*ROBOT_KEY, "ts").agg(F.min("current_edge").alias("edge_id"))
    rows = with_halo(rows, "ts", chunk_ms, SILENCE_MS)
    in_time = Window.partitionBy(*ROBOT_KEY, "_chunk").orderBy("ts")
    goes_on = (F.col("ts") - F.lag("ts").over(in_time) <= SILENCE_MS) & F.col("edge_id").eqNullSafe(F.lag("edge_id").over(in_time))
    rows = rows.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("long")).where("_own").drop("_chunk", "_own")
    numbered = keyed_running(rows, list(ROBOT_KEY), ["ts"], {"visit": ("sum", F.col("new"))}, chunk_ms)
    return (
        numbered.where("edge_id is not null").groupBy(*ROBOT_KEY, "visit", "edge_id")
        .agg(F.min("ts").alias("start"), F.max("ts").alias("end")).drop("visit")
    )


def edge_traffic(telemetry: DataFrame, edges: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Per road edge: visits, their mean length, the most visits of one run under way at once, and
    whether those were more than the edge's capacity."""
    visits = edge_visits(telemetry, chunk_ms).join(edges.select(F.col("id").alias("edge_id")), "edge_id", "left_semi")
    stays = visits.groupBy("edge_id").agg(F.count("*").alias("n_visits"), F.avg((F.col("end") - F.col("start")) / 1000.0).alias("mean_visit_s"))
    # a visit still counts at the instant it ends
    changes = F.explode(F.array(*[F.struct(F.col(c).alias("ts"), F.lit(i).alias("is_end"), F.lit(1 - 2 * i).alias("change")) for i, c in enumerate(("start", "end"))]))
    changes = visits.select("run_id", "edge_id", changes.alias("c")).groupBy("run_id", "edge_id", "c.ts", "c.is_end").agg(F.sum("c.change").alias("change"))
    busy = keyed_running(changes, ["run_id", "edge_id"], ["ts", "is_end"], {"busy": ("sum", F.col("change"))}, chunk_ms)
    peaks = busy.groupBy("edge_id").agg(F.max("busy").alias("peak"))
    roads = edges.select(F.col("id").alias("edge_id"), "capacity")
    out = roads.join(stays, "edge_id", "left").join(peaks, "edge_id", "left").withColumn("peak", F.coalesce("peak", F.lit(0)))
    return out.select(
        "edge_id", F.coalesce("n_visits", F.lit(0)).alias("n_visits"), "mean_visit_s", "peak", "capacity",
        (F.col("peak") > F.col("capacity")).alias("over_capacity"),
    )


def fleet_utilisation(telemetry: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Per robot key and UTC day: seconds in each state, metres driven, and the share of time moving.

    Time from one reading to the next counts for the earlier one, unless the robot was silent for
    longer than ``SILENCE_MS``. Of readings at one instant that with the smallest state, x and y counts.
    """
    x, y = clean("x"), clean("y")
    reading = F.struct(
        F.col("task_state").isNull().alias("no_state"), F.col("task_state").alias("state"),
        x.isNull().alias("no_x"), x.alias("x"), y.isNull().alias("no_y"), y.alias("y"),
    )
    rows = telemetry.where("ts is not null").groupBy(*ROBOT_KEY, "ts").agg(F.min(reading).alias("r"))
    # backwards in time, so that an hour sees the first reading of the next one
    rows = with_halo(rows.withColumn("back", -F.col("ts")), "back", chunk_ms, SILENCE_MS)
    order = Window.partitionBy(*ROBOT_KEY, "_chunk").orderBy("back")
    rows = rows.withColumns({"next_ts": F.lag("ts").over(order), "next": F.lag("r").over(order)}).where("_own")
    gap = F.col("next_ts") - F.col("ts")
    rows = rows.withColumn("span", F.when(gap <= SILENCE_MS, gap / 1000.0).otherwise(0.0))
    driven = F.when(F.col("span") > 0, F.hypot(F.col("next.x") - F.col("r.x"), F.col("next.y") - F.col("r.y")))
    state, day = F.col("r.state"), F.date_from_unix_date(F.floor(F.col("ts") / DAY_MS).cast("int"))
    known = F.coalesce(state.isin(*STATES), F.lit(False))
    daily = rows.groupBy(*ROBOT_KEY, day.alias("day")).agg(
        *[F.sum(F.when(state == s, F.col("span")).otherwise(0.0)).alias(f"{s}_s") for s in STATES],
        F.sum(F.when(known, 0.0).otherwise(F.col("span"))).alias("other_s"),
        F.sum(F.coalesce(driven, F.lit(0.0))).alias("distance_m"),
    )
    total = sum((F.col(f"{s}_s") for s in STATES), F.col("other_s"))
    return daily.withColumn("utilisation", F.try_divide("moving_s", total))
