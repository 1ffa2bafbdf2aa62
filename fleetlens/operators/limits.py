"""What every possible hard limit of a channel would catch and what it would cost.

A limit is a reading that really occurred. How many faults and how many nominal readings lie
beyond it are running sums over the readings in order. The readings are dealt in order to parts
of like size; each part is summed on its own and takes over the totals of the parts before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import ROBOT_KEY, clean
from fleetlens.functions.rules import DEFAULT_RULES
from fleetlens.operators.faults import fault_intervals, hour_of, nominal_history

FAULT_CHANNELS = {"thermal_drift": "motor_temp", "current_spike": "motor_current", "battery_collapse": "battery_pct"}


def channel_faults(faults: DataFrame) -> DataFrame:
    """Distinct faults with the channel they act on; a repeated label ends at its latest end."""
    channel = F.when(F.col("fault_type") == "intermittent_burst", F.col("params.channel"))
    for kind, acts_on in FAULT_CHANNELS.items():
        channel = F.when(F.col("fault_type") == kind, acts_on).otherwise(channel)
    found = fault_intervals(faults).withColumn("channel", channel).where(F.col("channel").isin(*[r.channel for r in DEFAULT_RULES]))
    return found.groupBy(*ROBOT_KEY, "fault_id", "start_ts", "channel").agg(F.max("end").alias("end"))


def badness(telemetry: DataFrame) -> DataFrame:
    """Readings in long form (channel, bad) with the other columns; ``bad`` grows with the danger."""
    readings = [F.struct(F.lit(r.channel).alias("channel"), (clean(r.channel) * (1 if r.upper else -1)).alias("bad")) for r in DEFAULT_RULES]
    return telemetry.select(*ROBOT_KEY, "ts", F.explode(F.array(*readings)).alias("r")).select(*ROBOT_KEY, "ts", "r.*").where("bad is not null")


def worst_readings(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    """(channel, bad): the worst reading within each fault that has one."""
    last = F.least(F.col("end"), telemetry.select(F.max("ts")).scalar().cast("double"))
    hours = F.explode(F.sequence(hour_of(F.col("start_ts")), hour_of(F.col("last")))).alias("hour")
    spans = faults.withColumn("last", last).where("start_ts <= last").select(
        *[F.col(k).alias(f"_{k}") for k in ROBOT_KEY], "fault_id", "start_ts", "end", F.col("channel").alias("_channel"), hours
    )
    ticks = badness(telemetry)
    same = F.col("run_id").eqNullSafe(F.col("_run_id")) & (F.col("robot_id") == F.col("_robot_id")) & (F.col("channel") == F.col("_channel"))
    within = same & (hour_of(F.col("ts")) == F.col("hour")) & F.col("ts").between(F.col("start_ts"), F.col("end"))
    return ticks.join(spans, within).groupBy(*ROBOT_KEY, "fault_id", "start_ts", "channel").agg(F.max("bad").alias("bad")).select("channel", "bad")


def limit_tradeoff(spark: SparkSession, telemetry: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Per channel and distinct reading, taken as a hard limit: faults found, recall, false alarms
    and their share of nominal readings. ``folder`` is a new folder for the ordered counts."""
    faults = channel_faults(labels)
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    points = (
        badness(telemetry).select("channel", "bad", none.alias("found"), none.alias("false"))
        .unionByName(badness(nominal_history(telemetry, labels)).select("channel", "bad", none.alias("found"), one.alias("false")))
        .unionByName(worst_readings(telemetry, faults).select("channel", "bad", one.alias("found"), none.alias("false")))
    )
    counts = points.groupBy("channel", "bad").agg(F.sum("found").alias("found"), F.sum("false").alias("false"))
    # parts must not change when a task is repeated, so they are written with the counts
    counts.repartitionByRange("channel", F.desc("bad")).withColumn("part", F.spark_partition_id()).write.parquet(folder)
    counts = spark.read.parquet(folder)
    totals = counts.groupBy("channel", "part").agg(F.sum("found").alias("part_found"), F.sum("false").alias("part_false"))
    earlier, channel = Window.partitionBy("channel").orderBy("part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("channel")
    totals = totals.select(
        "channel", "part", F.coalesce(F.sum("part_found").over(earlier), none).alias("before_found"),
        F.coalesce(F.sum("part_false").over(earlier), none).alias("before_false"), F.sum("part_false").over(channel).alias("n_nominal"),
    )
    worse = Window.partitionBy("channel", "part").orderBy(F.desc("bad")).rowsBetween(Window.unboundedPreceding, -1)
    n_found, n_false = (F.col(f"before_{c}") + F.coalesce(F.sum(c).over(worse), none) for c in ("found", "false"))
    sizes = faults.groupBy("channel").agg(F.count("*").alias("n_faults"))
    upper = F.col("channel").isin(*[r.channel for r in DEFAULT_RULES if r.upper])
    out = counts.join(totals, ["channel", "part"]).withColumns({"n_found": n_found, "n_false": n_false}).join(sizes, "channel", "left")
    return out.select(
        "channel", F.when(upper, F.col("bad")).otherwise(F.lit(0.0) - F.col("bad")).alias("hard_limit"),
        "n_found", F.try_divide("n_found", "n_faults").alias("recall"), "n_false", F.try_divide("n_false", "n_nominal").alias("false_rate"),
    )
