"""Experiment documents: the robot roster, per-robot missions and the fault schedule of a
run, read with Spark's JSON reader against a fixed schema and flattened into the shapes
of the roster, missions and fault tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARAMS = T.StructType(
    [T.StructField(n, T.StringType() if n in ("frozen_channel", "channel") else T.DoubleType()) for n in (
        "ramp_rate_c_per_s", "plateau_temp_c", "ramp_duration_s", "peak_a", "rise_time_s", "hold_duration_s",
        "drain_rate_multiplier", "trigger_pct", "frozen_channel", "freeze_duration_s", "channel", "burst_delta",
        "burst_duration_s", "burst_interval_s",
    )]
)
DOCUMENT = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("repair_node", T.StringType()),
        T.StructField("reserve_node", T.StringType()),
        T.StructField("fleet", T.ArrayType(T.StructType([
            T.StructField("robot_id", T.StringType()), T.StructField("model", T.StringType()),
            T.StructField("start_node", T.StringType()),
        ]))),
        T.StructField("tasks", T.ArrayType(T.StructType([
            T.StructField("robot_id", T.StringType()), T.StructField("start_time_s", T.DoubleType()),
            T.StructField("goal_sequence", T.ArrayType(T.StringType())),
        ]))),
        T.StructField("fault_schedule", T.ArrayType(T.StructType([
            T.StructField("fault_id", T.StringType()), T.StructField("robot_id", T.StringType()),
            T.StructField("fault_type", T.StringType()), T.StructField("start_time_s", T.DoubleType()),
            T.StructField("end_time_s", T.DoubleType()), T.StructField("params", PARAMS),
        ]))),
    ]
)


def read_documents(spark: SparkSession, path: str, one_per_file: bool = True) -> DataFrame:
    """Experiment documents under ``path``: one pretty-printed document per file, or with
    ``one_per_file`` false one document per line."""
    return spark.read.schema(DOCUMENT).option("multiLine", one_per_file).json(path)


def roster(docs: DataFrame) -> DataFrame:
    """Roster rows; ``seq`` is the robot's position in the document's fleet list, from 1."""
    return docs.select("run_id", F.posexplode("fleet").alias("seq", "r")).select(
        "run_id", "r.robot_id", "r.model", "r.start_node", (F.col("seq") + 1).cast("int").alias("seq")
    )


def missions(docs: DataFrame) -> DataFrame:
    return docs.select("run_id", F.explode("tasks").alias("m")).select(
        "run_id", "m.robot_id", "m.start_time_s", "m.goal_sequence"
    )


def fault_schedule(docs: DataFrame) -> DataFrame:
    return docs.select("run_id", F.explode("fault_schedule").alias("f")).select(
        "f.fault_id", "f.robot_id", "run_id", "f.fault_type", "f.start_time_s", "f.end_time_s", "f.params"
    )


def load_experiment(docs: DataFrame) -> DataFrame:
    """One row per run: its settings and the roster, missions and fault schedule as arrays
    of the table rows they become."""
    r = roster(docs).groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("seq", "robot_id", "model", "start_node"))).alias("roster"))
    m = missions(docs).groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("robot_id", "start_time_s", "goal_sequence"))).alias("missions"))
    f = fault_schedule(docs).groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("start_time_s", "fault_id", "robot_id", "fault_type", "end_time_s", "params"))).alias("fault_schedule")
    )
    base = docs.select("run_id", "experiment_id", "duration_s", "repair_node", "reserve_node")
    out = base
    for part in (r, m, f):
        p = part.withColumnRenamed("run_id", "_p_run")
        out = out.join(p, out["run_id"].eqNullSafe(p["_p_run"]), "left").drop("_p_run")
    return out
