"""Questions over the archived history tables: counts, means and top-k reports.

Each function takes the stored tables as DataFrames. Counts include stored repeats, since
they answer "how many rows were archived". Top-k reports always break ties on ids, so a
result never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import PREDICTION_COLUMNS, TELEMETRY_COLUMNS, clean


def message_count(telemetry: DataFrame) -> DataFrame:
    return telemetry.agg(F.count(F.lit(1)).alias("n"))


def robot_count(telemetry: DataFrame) -> DataFrame:
    return telemetry.agg(F.count_distinct("robot_id").alias("n"))


def avg_temp_by_robot(telemetry: DataFrame) -> DataFrame:
    return telemetry.groupBy("robot_id").agg(F.avg(clean("motor_temp")).alias("avg_temp"))


def anomalies_by_type(anomalies: DataFrame) -> DataFrame:
    return anomalies.groupBy("type").agg(F.count(F.lit(1)).alias("n"))


def count_of_type(anomalies: DataFrame, kind: str) -> DataFrame:
    return anomalies.filter(F.col("type") == kind).agg(F.count(F.lit(1)).alias("n"))


def unhealthy_robot_count(anomalies: DataFrame) -> DataFrame:
    return anomalies.filter(F.col("type") == "health").agg(F.count_distinct("robot_id").alias("n"))


def faults_by_type(faults: DataFrame) -> DataFrame:
    return faults.groupBy("fault_type").agg(F.count(F.lit(1)).alias("n"))


def faults_by_robot(faults: DataFrame) -> DataFrame:
    return faults.groupBy("robot_id").agg(F.count(F.lit(1)).alias("n"))


def avg_fault_duration(faults: DataFrame) -> DataFrame:
    return faults.agg(F.avg(F.col("end_time_s") - F.col("start_time_s")).alias("avg_duration_s"))


def most_urgent_prediction(predictions: DataFrame) -> DataFrame:
    return (
        predictions.filter(F.col("lead_time_s").isNotNull())
        .orderBy("lead_time_s", "robot_id", "channel", "predicted_at_ts")
        .limit(1)
        .select(*PREDICTION_COLUMNS)
    )


def predicted_robot_count(predictions: DataFrame) -> DataFrame:
    return predictions.agg(F.count_distinct("robot_id").alias("n"))


def avg_value_by_channel(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("channel").agg(F.avg("current_value").alias("avg_value"))


def busiest_robot(telemetry: DataFrame) -> DataFrame:
    # partial counts per robot collapse before the shuffle, so a hot robot costs nothing
    return (
        telemetry.filter(F.col("robot_id").isNotNull())
        .groupBy("robot_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "robot_id")
        .limit(1)
    )


def top_fault_type(faults: DataFrame) -> DataFrame:
    return (
        faults.groupBy("fault_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("fault_type"))
        .limit(1)
    )


def health_citing(anomalies: DataFrame, channel: str) -> DataFrame:
    return anomalies.filter(
        (F.col("type") == "health") & F.coalesce(F.array_contains("threshold_reasons", channel), F.lit(False))
    )


def breach_count(anomalies: DataFrame, channel: str) -> DataFrame:
    return health_citing(anomalies, channel).agg(F.count(F.lit(1)).alias("n"))


def imminent_prediction_count(predictions: DataFrame, s: float = 300.0) -> DataFrame:
    return predictions.agg(F.count_if(F.col("lead_time_s") < F.lit(s)).alias("n"))


def faults_with_avg_temp(faults: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Fault count and mean temperature per robot id.

    Both sides are aggregated to one row per robot before the join, so the join is between
    two small tables however many ticks a robot has. ``n_pairs`` reports the product a
    join-then-count would give.
    """
    f = faults.groupBy("robot_id").agg(F.count(F.lit(1)).alias("n_faults"))
    t = telemetry.groupBy("robot_id").agg(
        F.avg(clean("motor_temp")).alias("avg_temp"), F.count(F.lit(1)).alias("n_ticks")
    )
    return f.join(t, "robot_id").select(
        "robot_id", "n_faults", "avg_temp", (F.col("n_faults") * F.col("n_ticks")).alias("n_pairs")
    )


def fleet_avg_current(telemetry: DataFrame) -> DataFrame:
    return telemetry.agg(F.avg(clean("motor_current")).alias("avg_current"))


def fault_type_count(faults: DataFrame) -> DataFrame:
    return faults.agg(F.count_distinct("fault_type").alias("n"))


def low_battery_readings(telemetry: DataFrame, pct: float = 20.0, k: int = 50) -> DataFrame:
    # a top-k report: Spark plans it as TakeOrderedAndProject, a per-partition top-k
    return (
        telemetry.filter(clean("battery_pct") < F.lit(pct))
        .orderBy(F.desc("ts"), "robot_id", F.asc_nulls_first("run_id"), "battery_pct")
        .limit(k)
        .select(*TELEMETRY_COLUMNS)
    )


def breaches_by_robot(anomalies: DataFrame, channel: str = "motor_temp") -> DataFrame:
    return (
        health_citing(anomalies, channel)
        .groupBy("robot_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "robot_id")
    )


def thermal_fault_params(faults: DataFrame) -> DataFrame:
    return faults.filter(F.col("fault_type") == "thermal_drift").select(
        "fault_id", "robot_id", "run_id", "start_time_s", "end_time_s",
        F.col("params.plateau_temp_c").alias("plateau_temp_c"),
        F.col("params.ramp_rate_c_per_s").alias("ramp_rate_c_per_s"),
    )


def deadlocks_on_edge(anomalies: DataFrame, edge: str = "A05-A06") -> DataFrame:
    return anomalies.filter((F.col("type") == "deadlock") & (F.col("current_edge") == edge)).agg(
        F.count(F.lit(1)).alias("n")
    )


def prediction_sample(predictions: DataFrame, k: int = 5) -> DataFrame:
    return (
        predictions.orderBy("predicted_at_ts", "robot_id", "channel", F.asc_nulls_first("run_id"), "lead_time_s")
        .limit(k)
        .select(*PREDICTION_COLUMNS)
    )
