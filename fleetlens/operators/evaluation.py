"""Scoring detectors against fault labels, and load-test throughput.

"First event at or after t" lookups (fault onset to first alert, warning to repair) are
forward as-of joins. They are done as a suffix minimum over the union of both sides per
robot key, using the chunked keyed scan, so no label is paired with every later alert.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import ROBOT_KEY, key_match
from fleetlens.functions.scans import keyed_running


def robot_keys(telemetry: DataFrame) -> DataFrame:
    return telemetry.select(*ROBOT_KEY).distinct()


def detection_outcomes(telemetry: DataFrame, anomalies: DataFrame, faults: DataFrame, kind: str = "health") -> DataFrame:
    robots = robot_keys(telemetry)
    labelled = faults.select(*ROBOT_KEY).distinct().withColumn("has_fault", F.lit(True))
    flagged = anomalies.filter(F.col("type") == kind).select(*ROBOT_KEY).distinct().withColumn("flagged", F.lit(True))
    j = robots.join(labelled, key_match(robots, labelled), "left").select(robots["run_id"], robots["robot_id"], "has_fault")
    j2 = j.join(flagged, key_match(j, flagged), "left").select(j["run_id"], j["robot_id"], "has_fault", "flagged")
    return j2.select(
        "run_id", "robot_id",
        F.coalesce("has_fault", F.lit(False)).alias("has_fault"),
        F.coalesce("flagged", F.lit(False)).alias("flagged"),
    )


def detection_scores(outcomes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Confusion counts, precision, recall and F-score (2TP/(2TP+FP+FN)), null when undefined."""
    pos, flag = F.col("has_fault"), F.col("flagged")
    aggs = [
        F.count_if(pos & flag).alias("tp"), F.count_if(~pos & flag).alias("fp"),
        F.count_if(pos & ~flag).alias("fn"), F.count_if(~pos & ~flag).alias("tn"),
    ]
    g = outcomes.groupBy(*by).agg(*aggs) if by else outcomes.agg(*aggs)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return g.select(
        *(by or []), "tp", "fp", "fn", "tn",
        F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
        F.try_divide(tp.cast("double"), tp + fn).alias("recall"),
        F.try_divide((2 * tp).cast("double"), 2 * tp + fp + fn).alias("f_score"),
    )


def metric_rows(summary: DataFrame) -> DataFrame:
    """One-row summary to (metric, value) rows."""
    cols = [c for c in summary.columns]
    return summary.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])).alias("m")
    ).select("m.*")


def export_report(detail: DataFrame, summary: DataFrame, path: str) -> None:
    """Write per-item detail and (metric, value) summary rows as CSV with headers."""
    detail.write.mode("overwrite").option("header", True).csv(f"{path}/detail")
    metric_rows(summary).coalesce(1).write.mode("overwrite").option("header", True).csv(f"{path}/summary")


def next_event_at_or_after(
    probes: DataFrame, events: DataFrame, keys=ROBOT_KEY, probe_ts: str = "ts", event_ts: str = "ts"
) -> DataFrame:
    """For each probe row, the smallest event time >= its time with the same key.

    Both sides are stacked and scanned per key from the latest time backwards, carrying
    the minimum event time seen; an event at the same instant as a probe counts.
    """
    p = probes.withColumn("_t", F.col(probe_ts)).withColumn("_probe", F.lit(1)).withColumn("_e", F.lit(None).cast("long"))
    e = events.select(*keys, F.col(event_ts).alias("_t")).withColumn("_probe", F.lit(0)).withColumn("_e", F.col("_t"))
    for c in p.columns:
        if c not in e.columns:
            e = e.withColumn(c, F.lit(None).cast(p.schema[c].dataType))
    u = p.unionByName(e.select(*p.columns)).withColumn("_neg", -F.col("_t"))
    scanned = keyed_running(u, list(keys), ["_neg", "_probe"], {"_next": ("max", -F.col("_e"))})
    return scanned.filter(F.col("_probe") == 1).withColumn("next_ts", -F.col("_next")).drop("_t", "_probe", "_e", "_neg", "_next")


def alert_latency(faults: DataFrame, anomalies: DataFrame, kind: str = "health") -> DataFrame:
    """Onset of each distinct label to the first alert of ``kind`` of the same robot."""
    labels = faults.select(*ROBOT_KEY, "fault_id", "start_ts", "fault_type").filter(F.col("start_ts").isNotNull()).distinct()
    alerts = anomalies.filter((F.col("type") == kind) & F.col("ts").isNotNull()).select(*ROBOT_KEY, "ts")
    j = next_event_at_or_after(labels, alerts, probe_ts="start_ts")
    latency = (F.col("next_ts") - F.col("start_ts")) / 1000.0
    return j.select(
        "run_id", "robot_id", "fault_id", "start_ts", "fault_type", F.col("next_ts").alias("first_alert_ts"),
        latency.alias("latency_s"), latency.isNotNull().alias("detected"),
    )


def latency_summary(latencies: DataFrame) -> DataFrame:
    return latencies.agg(
        F.count(F.lit(1)).alias("trials"), F.count_if("detected").alias("successes"),
        F.avg("latency_s").alias("mean_latency_s"), F.max("latency_s").alias("max_latency_s"),
    )


def repair_latency(anomalies: DataFrame, telemetry: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each early warning to the first tick of the same robot heading to a repair node."""
    warnings = (
        anomalies.filter((F.col("type") == "early_warning") & F.col("ts").isNotNull() & F.col("robot_id").isNotNull())
        .select(*ROBOT_KEY, "channel", F.col("ts").alias("warning_ts"))
        .distinct()
    )
    repair_nodes = nodes.filter(F.col("kind") == "repair").select(F.col("id").alias("goal_node"))
    heading = telemetry.join(repair_nodes, "goal_node", "left_semi").select(*ROBOT_KEY, "ts")
    j = next_event_at_or_after(warnings, heading, probe_ts="warning_ts")
    return j.select(
        "run_id", "robot_id", "channel", "warning_ts", F.col("next_ts").alias("repair_ts"),
        ((F.col("next_ts") - F.col("warning_ts")) / 1000.0).alias("latency_s"),
    )


def throughput_profile(trials: DataFrame, telemetry: DataFrame, ratio_floor: float = 0.8) -> DataFrame:
    """Achieved against offered rate per load trial; the peak and the first break."""
    ticks = telemetry.join(trials.select("run_id"), "run_id", "left_semi").groupBy("run_id").agg(F.count(F.lit(1)).alias("n_ticks"))
    j = trials.join(ticks, "run_id", "left").withColumn("n_ticks", F.coalesce("n_ticks", F.lit(0)).cast("long"))
    achieved = F.try_divide(F.col("n_ticks").cast("double"), F.col("duration_s"))
    ratio = F.when(F.col("target_rate") != 0, achieved / F.col("target_rate"))
    j = j.select(
        "run_id", "level", F.col("target_rate").cast("double").alias("target_rate"), "n_ticks",
        achieved.alias("achieved_rate"), ratio.alias("ratio"),
    ).withColumn("below", F.coalesce(F.col("ratio") < ratio_floor, F.lit(False)))
    # the trials table has one row per trial, so these two scalars are cheap
    peak = j.select(F.max("achieved_rate")).scalar()
    first = j.filter("below").select(F.min_by("run_id", F.struct("target_rate", "run_id"))).scalar()
    return j.select(
        "*", F.coalesce(F.col("achieved_rate") == peak, F.lit(False)).alias("is_peak"),
        F.coalesce(F.col("run_id") == first, F.lit(False)).alias("first_break"),
    )



def run_summaries(telemetry: DataFrame, anomalies: DataFrame, faults: DataFrame, trials: DataFrame) -> DataFrame:
    """One index entry per run id: its type (a load trial, a fault run or a nominal run),
    its time (first tick) and a summary of ticks, robots, alerts by type and faults."""
    ticks = telemetry.groupBy("run_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count("*").alias("ticks"), F.countDistinct("robot_id").alias("robots"),
    )
    alerts = anomalies.groupBy("run_id").pivot("type", ["health", "early_warning", "livelock", "deadlock"]).count()
    labels = faults.groupBy("run_id").agg(F.countDistinct("fault_id", "robot_id").alias("faults"))
    loads = trials.groupBy("run_id").agg(F.count("*").alias("trials"), F.max("target_rate").alias("peak_target_rate"))
    j = ticks
    for other in (alerts, labels, loads):
        o = other.withColumnRenamed("run_id", "_o_run")
        j = j.join(o, j["run_id"].eqNullSafe(o["_o_run"]), "left").drop("_o_run")
    run_type = F.when(F.col("trials").isNotNull(), "efficiency").when(F.col("faults").isNotNull(), "effectiveness").otherwise("nominal")
    secs = (F.col("last_ts") - F.col("first_ts")) / 1000.0
    summary = F.struct(
        F.col("ticks"), F.col("robots"), secs.alias("duration_s"),
        F.try_divide(F.col("ticks").cast("double"), secs).alias("ticks_per_s"),
        *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(f"{k}_alerts") for k in ("health", "early_warning", "livelock", "deadlock")],
        F.coalesce(F.col("faults"), F.lit(0)).alias("faults"),
        F.col("peak_target_rate"),
    )
    return j.select(run_type.alias("run_type"), "run_id", F.timestamp_millis("first_ts").alias("timestamp"), summary.alias("summary"))


def update_index(index: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Merge new entries into an index; an entry for a run id that the index has replaces the older one."""
    if index is None:
        return entries
    again = entries.select(F.col("run_id").alias("_again"))
    return index.join(again, F.col("run_id").eqNullSafe(F.col("_again")), "left_anti").unionByName(entries)


def read_index(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest published version of the run index under ``path``; None if there is none yet."""
    try:
        newest = spark.read.parquet(f"{path}/published").agg(F.max_by("version", "number")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return spark.read.parquet(f"{path}/{newest}")


def store_index(index: DataFrame, path: str) -> DataFrame:
    """Write ``index`` as a new version under ``path`` and publish it.

    A version is complete before the one small file that names it appears, so a reader sees
    the old index or the new one, and a write that fails halfway changes nothing.
    """
    spark = index.sparkSession
    version = f"version-{uuid.uuid4().hex}"
    index.write.parquet(f"{path}/{version}")
    spark.range(1).select(F.lit(version).alias("version"), F.lit(time.time_ns()).alias("number")).coalesce(1).write.mode(
        "append"
    ).parquet(f"{path}/published")
    return spark.read.parquet(f"{path}/{version}")


def answer_rows(question_id: str, answer: DataFrame) -> DataFrame:
    """An answer table as (question_id, row_no, values): each row's values as text."""
    answer = answer.toDF(*[f"c{i}" for i in range(len(answer.columns))])  # names may repeat
    vals = F.array(*[F.col(c).cast("string") for c in answer.columns])
    return answer.select(F.lit(question_id).alias("question_id"), vals.alias("values")).withColumn(
        "row_no", F.monotonically_increasing_id()
    )


def answers_match(expected: DataFrame, actual: DataFrame, tol: float = 0.5) -> DataFrame:
    """Per question, whether every expected row has an actual row holding all its values in
    any of its columns: numbers within ``tol``, other values equal as text, null equal to null. Extra actual
    rows are allowed and a question with no expected rows matches."""
    e = expected.select("question_id", F.col("row_no").alias("_erow"), F.col("values").alias("_ev"))
    a = actual.select(F.col("question_id").alias("_q"), F.col("values").alias("_av"))

    def holds(ev):
        return F.exists(
            "_av",
            lambda av: F.coalesce(
                F.abs(av.try_cast("double") - ev.try_cast("double")) <= tol,
                F.lit(False),
            ) | av.eqNullSafe(ev),
        )

    pairs = e.join(a, e["question_id"] == a["_q"], "left").withColumn(
        "_ok", F.coalesce(F.forall("_ev", holds), F.lit(False)) & F.col("_av").isNotNull()
    )
    per_row = pairs.groupBy("question_id", "_erow").agg(F.max(F.col("_ok").cast("int")).alias("_hit"))
    per_q = per_row.groupBy("question_id").agg((F.min("_hit") == 1).alias("matched"))
    asked = expected.select("question_id").union(actual.select("question_id")).distinct()
    return asked.join(per_q, "question_id", "left").select("question_id", F.coalesce("matched", F.lit(True)).alias("matched"))


def accuracy(matches: DataFrame) -> DataFrame:
    return matches.agg(
        F.count("*").alias("questions"), F.count_if("matched").alias("matched"),
        F.try_divide(F.count_if("matched").cast("double"), F.count("*")).alias("accuracy"),
    )


def detection_under_load(trials: DataFrame, telemetry: DataFrame, anomalies: DataFrame, faults: DataFrame) -> DataFrame:
    """Per load trial: the rate of its ticks, and its robots by whether they had a labelled fault
    and whether a health alert named them."""
    robots = telemetry.join(trials.select("run_id"), "run_id", "left_semi").groupBy("run_id", "robot_id").agg(F.count("*").alias("ticks"))
    faulty = faults.select("run_id", "robot_id").distinct().withColumn("faulty", F.lit(True))
    flagged = anomalies.where("type = 'health'").select("run_id", "robot_id").distinct().withColumn("flagged", F.lit(True))
    keys = ["run_id", "robot_id"]
    judged = robots.join(faulty, keys, "left").join(flagged, keys, "left").fillna(False, ["faulty", "flagged"])
    counts = {"tp": "faulty and flagged", "fp": "flagged and not faulty", "fn": "faulty and not flagged", "tn": "not faulty and not flagged"}
    per_run = judged.groupBy("run_id").agg(F.sum("ticks").alias("ticks"), *[F.count_if(F.expr(c)).alias(name) for name, c in counts.items()])
    out = trials.join(per_run, "run_id", "left").fillna(0, ["ticks", *counts])
    return out.select(
        "run_id", "level", "robots", "target_rate", F.try_divide("ticks", "duration_s").alias("achieved_rate"), *counts,
        F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"), F.try_divide("tp", F.col("tp") + F.col("fn")).alias("recall"),
    )
