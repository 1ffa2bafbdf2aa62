"""Incidents: a robot's alerts that follow closely on each other, with the faults behind them.

Alerts are merged by session windows, first within each hour and then over the hours' incidents,
so a robot with much of the alerts is worked on in many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import ROBOT_KEY
from fleetlens.operators.faults import fault_intervals, hour_of

QUIET_MS = 60_000  # a robot without an alert for longer than this has its incident behind it
MOMENTS, LOCKS = ("health", "early_warning"), ("livelock", "deadlock")


def alert_spans(anomalies: DataFrame) -> DataFrame:
    """(run_id, robot_id, type, start, end, channels): each distinct span of a robot's alerts.

    A deadlock concerns all its robots. Alerts without a robot or a readable time, or that end
    before they start, are left out.
    """
    moment, kind = F.col("type").isin(*MOMENTS), F.col("type")
    start, end = (F.when(moment, F.col("ts")).otherwise(F.unix_millis(_time(c))) for c in ("window_start", "window_end"))
    robots = F.when(kind == "deadlock", F.col("robots")).otherwise(F.array("robot_id"))
    channels = F.array_compact(F.concat(F.coalesce("threshold_reasons", F.array().cast("array<string>")), F.array("channel")))
    spans = anomalies.where(kind.isin(*MOMENTS, *LOCKS)).select(
        "run_id", F.explode(robots).alias("robot_id"), "type", start.alias("start"), end.alias("end"), channels.alias("channels")
    )
    return spans.where("robot_id is not null and start <= end").groupBy(*ROBOT_KEY, "type", "start", "end").agg(_union("channels"))


def _time(column: str) -> Column:
    """The instant written in a text column, null if it isn't one."""
    well_formed = F.col(column).rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")
    return F.try_to_timestamp(F.when(well_formed, F.concat(F.col(column), F.lit(" +0000"))), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def _union(column: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(column)))).alias(column)


def merged(spans: DataFrame, *more: str) -> DataFrame:
    """Join spans (start, end, n_alerts, types, channels) of a robot key that lie at most ``QUIET_MS`` apart."""
    # half a millisecond keeps a start exactly at the limit inside
    length = F.make_interval(secs=((F.col("end") - F.col("start") + QUIET_MS) / 1000.0 + 0.0005).cast("decimal(18,6)"))
    session = F.session_window(F.timestamp_millis("start"), length)
    return spans.groupBy(*ROBOT_KEY, *more, session.alias("session")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_alerts").alias("n_alerts"), _union("types"), _union("channels")
    ).drop("session", *more)


def incident_log(anomalies: DataFrame, faults: DataFrame) -> DataFrame:
    """One row per incident: its time span, alerts, their kinds and channels, and the labelled faults it overlaps."""
    spans = alert_spans(anomalies).withColumns({"n_alerts": F.lit(1), "types": F.array("type"), "hour": hour_of(F.col("start"))})
    incidents = merged(merged(spans, "hour"))
    labels = fault_intervals(faults).select(*[F.col(k).alias(f"_{k}") for k in ROBOT_KEY], "fault_id", F.col("start_ts").alias("_start"), F.col("end").alias("_end"))
    labels = labels.where("_start <= _end").distinct()
    # both sides are cut at hour borders, within the time that the other side covers
    first, last = (labels.select(f).scalar() for f in (F.min("_start"), F.max("_end")))
    cut = _by_hour(incidents.select(*ROBOT_KEY, "start", "end"), "start", "end", first, last)
    first, last = (incidents.select(f).scalar() for f in (F.min("start"), F.max("end")))
    labels = _by_hour(labels, "_start", "_end", first, last).withColumnRenamed("hour", "_hour")
    same = F.col("run_id").eqNullSafe(F.col("_run_id")) & (F.col("robot_id") == F.col("_robot_id")) & (F.col("hour") == F.col("_hour"))
    behind = cut.join(labels, same & (F.col("start") <= F.col("_end")) & (F.col("_start") <= F.col("end")))
    behind = behind.groupBy(*[F.col(k).alias(f"_{k}") for k in ROBOT_KEY], F.col("start").alias("_start")).agg(F.array_sort(F.collect_set("fault_id")).alias("fault_ids"))
    same = F.col("run_id").eqNullSafe(F.col("_run_id")) & (F.col("robot_id") == F.col("_robot_id")) & (F.col("start") == F.col("_start"))
    return incidents.join(behind, same, "left").select(
        *ROBOT_KEY, F.col("start").alias("start_ts"), F.col("end").alias("end_ts"), "n_alerts", "types", "channels",
        F.coalesce("fault_ids", F.array().cast("array<string>")).alias("fault_ids"),
    )


def _by_hour(spans: DataFrame, start: str, end: str, first: Column, last: Column) -> DataFrame:
    """A copy of each span for every ``hour`` of it that lies between ``first`` and ``last``."""
    low, high = F.greatest(F.col(start), first.cast("long")), F.least(F.col(end).cast("double"), last.cast("double"))
    return spans.withColumns({"_low": low, "_high": high}).where("_low <= _high").withColumn(
        "hour", F.explode(F.sequence(hour_of(F.col("_low")), hour_of(F.col("_high"))))
    ).drop("_low", "_high")
