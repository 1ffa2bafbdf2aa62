"""Views over stored forecasts: the latest per robot and channel, and the risk board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import PREDICTION_COLUMNS


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Newest forecast per robot and channel within the newest run, plus runless ones.

    The newest run is that of the newest pass (ties to the greatest run id). Per robot
    and channel the newest pass wins, then a non-null run, then the smaller lead time.
    """
    newest_run = predictions.select(F.max_by("run_id", F.struct("predicted_at_ts", "run_id"))).scalar()
    qualifying = predictions.filter(F.col("run_id").eqNullSafe(newest_run) | F.col("run_id").isNull())
    best = qualifying.groupBy("robot_id", "channel").agg(
        F.max_by(
            F.struct(*PREDICTION_COLUMNS),
            F.struct("predicted_at_ts", F.col("run_id").isNotNull(), -F.col("lead_time_s")),
        ).alias("_p")
    )
    return best.select("_p.*").orderBy("lead_time_s", "robot_id", "channel")


def risk_level(lead: Column) -> Column:
    return F.when(lead < 300, "high").when(lead < 900, "mid").otherwise("low")


def risk_board(predictions: DataFrame, anomalies: DataFrame, as_of_ms: int | None = None) -> DataFrame:
    """Per robot and channel, a warning of the last 120 s overrides the latest forecast;
    ranked by lead time with high (< 300 s), mid (< 900 s) and low levels."""
    warnings = anomalies.filter((F.col("type") == "early_warning") & F.col("ts").isNotNull())
    if as_of_ms is None:
        p_max = predictions.select(F.max("predicted_at_ts")).scalar()
        w_max = warnings.select(F.max("ts")).scalar()
        as_of = F.greatest(p_max, w_max)
    else:
        as_of = F.lit(as_of_ms)
    key = ["run_id", "robot_id", "channel"]
    fc = (
        predictions.filter(F.col("predicted_at_ts") <= as_of)
        .groupBy(*key)
        .agg(F.max_by("lead_time_s", F.struct("predicted_at_ts", -F.col("lead_time_s"))).alias("f_lead"))
    )
    wn = (
        warnings.filter((F.col("ts") >= as_of - F.lit(120_000)) & (F.col("ts") <= as_of))
        .groupBy(*key)
        .agg(F.max_by("lead_time_s", F.struct("ts", -F.col("lead_time_s"))).alias("w_lead"), F.lit(True).alias("w"))
        .select(*[F.col(k).alias(f"w_{k}") for k in key], "w_lead", "w")
    )
    cond = (
        F.col("run_id").eqNullSafe(F.col("w_run_id"))
        & (F.col("robot_id") == F.col("w_robot_id"))
        & (F.col("channel") == F.col("w_channel"))
    )
    j = fc.join(wn, cond, "full_outer")
    lead = F.when(F.col("w"), F.col("w_lead")).otherwise(F.col("f_lead"))
    out = j.select(
        *[F.coalesce(F.col(k), F.col(f"w_{k}")).alias(k) for k in key],
        F.when(F.col("w"), "warning").otherwise("forecast").alias("source"),
        lead.alias("lead_time_s"),
    ).withColumn("level", risk_level(F.col("lead_time_s")))
    return out.orderBy("lead_time_s", "robot_id", "channel")
