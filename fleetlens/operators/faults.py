"""Fault intervals: labelling ticks, nominal history, false alarms and limit calibration.

Labels are few next to ticks. Their intervals are cut at hour borders and gathered into one
small array per robot key and hour, which joins the ticks of that hour alone; the interval
test then runs on the array inside each row. A tick stays one row however many labels
overlap it, looks at no labels of other hours, and a busy robot spreads over many join keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import ROBOT_KEY, clean
from fleetlens.functions.rules import DEFAULT_RULES, rules_with
from fleetlens.functions.scans import DEFAULT_CHUNK_MS, chunk_of


def fault_intervals(faults: DataFrame) -> DataFrame:
    """Label intervals ``[start_ts, end]``; a missing end comes from the planned duration."""
    end = F.coalesce(
        F.col("end_ts").cast("double"),
        F.col("start_ts") + F.lit(1000.0) * (F.col("end_time_s") - F.col("start_time_s")),
    )
    return faults.select(*ROBOT_KEY, "fault_id", "fault_type", "start_ts", end.alias("end"), "params")


def intervals_by_hour(faults: DataFrame, latest: Column) -> DataFrame:
    """Per robot key and hour, the label intervals that reach into that hour.

    ``latest`` is the last time of interest, so that a label with a far-off end takes no more
    hours than there is history.
    """
    iv = fault_intervals(faults).withColumn("_last", F.least(F.col("end"), latest.cast("double")))
    hours = F.sequence(hour_of(F.col("start_ts")), hour_of(F.col("_last")))
    return (
        iv.filter("start_ts <= _last")
        .withColumn("_iv_hour", F.explode(hours))
        .groupBy(*[F.col(k).alias(f"_iv_{k}") for k in ROBOT_KEY], "_iv_hour")
        .agg(F.collect_set(F.struct(F.col("start_ts").alias("s"), F.col("end").alias("e"), F.col("fault_type").alias("t"))).alias("_ivs"))
    )


def hour_of(ts: Column) -> Column:
    return chunk_of(ts, DEFAULT_CHUNK_MS)


def with_intervals(df: DataFrame, faults: DataFrame) -> DataFrame:
    """Attach ``_hits``: the intervals of the row's robot key that contain its ``ts``."""
    ivs = intervals_by_hour(faults, df.select(F.max("ts")).scalar())
    cond = (
        df["run_id"].eqNullSafe(ivs["_iv_run_id"]) & (df["robot_id"] == ivs["_iv_robot_id"])
        & (hour_of(df["ts"]) == ivs["_iv_hour"])
    )
    j = df.join(ivs, cond, "left")
    hits = F.filter(
        F.coalesce(F.col("_ivs"), F.array().cast("array<struct<s:bigint,e:double,t:string>>")),
        lambda iv: (iv["s"] <= F.col("ts")) & (F.col("ts") <= iv["e"]),
    )
    return j.withColumn("_hits", hits).drop("_ivs", "_iv_run_id", "_iv_robot_id", "_iv_hour")


def label_fault_windows(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    j = with_intervals(telemetry.select("ts", *ROBOT_KEY), faults)
    types = F.array_sort(F.array_distinct(F.filter(F.transform("_hits", lambda h: h["t"]), lambda t: t.isNotNull())))
    return j.select(
        "ts", "robot_id", "run_id", (F.size("_hits") > 0).alias("in_fault"), types.alias("fault_types")
    )


def nominal_history(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    """Ticks outside every labelled fault interval of their robot; null times are kept."""
    j = with_intervals(telemetry, faults)
    return j.filter(F.col("ts").isNull() | (F.size("_hits") == 0)).select(*telemetry.columns)


def false_alarms(anomalies: DataFrame, faults: DataFrame) -> DataFrame:
    health = anomalies.filter((F.col("type") == "health") & F.col("ts").isNotNull())
    j = with_intervals(health, faults)
    return j.filter(F.size("_hits") == 0).drop("_hits")


def false_alarms_by_channel(anomalies: DataFrame, faults: DataFrame) -> DataFrame:
    fa = false_alarms(anomalies, faults)
    return (
        fa.select(F.explode("threshold_reasons").alias("channel"))
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def channel_values(nominal: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Nominal readings in long form (channel, value), nulls and NaN dropped."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(r.channel).alias("channel"), clean(r.channel).alias("value")) for r in rules])
    )
    return nominal.select(stacked.alias("_c")).select("_c.*").filter(F.col("value").isNotNull())


def quantile_probs(rules=DEFAULT_RULES) -> dict[str, float]:
    return {r.channel: 0.995 if r.upper else 0.005 for r in rules}


def exact_quantiles(
    values: DataFrame, probs: dict[str, float], bins: int = 4096, few: int = 100_000
) -> DataFrame:
    """Exact linear-interpolated quantiles per channel, without sorting or collecting a column.

    The value at a rank is searched for by histogram: ``bins`` equal parts of the range that
    holds it are counted, and the part with the rank becomes the next range, until it has at
    most ``few`` values or is as narrow as doubles allow. The distinct values of that range are
    then counted, and the two values next to p*(n-1) read off. Every pass is a partial
    aggregation spread over all tasks; at most ``bins`` counts a channel reach Spark's driver.
    """
    spark = values.sparkSession
    v = values.filter(F.col("channel").isin(*probs))
    ranges = {
        r["channel"]: Range(r["lo"], r["hi"], 0, r["n"], r["n"])
        for r in v.groupBy("channel").agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("*").alias("n")).collect()
    }
    while wide := {c: r for c, r in ranges.items() if r.inside > few and r.splits(bins)}:
        rank = {c: int(probs[c] * (r.total - 1)) for c, r in wide.items()}
        part = _by_channel({c: F.least(F.floor((F.col("value") - r.lo) / r.width(bins)), F.lit(bins - 1)) for c, r in wide.items()})
        counted = (
            v.filter(_by_channel({c: F.col("value").between(r.lo, r.hi) for c, r in wide.items()}))
            .groupBy("channel", part.alias("part"))
            .agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
            .collect()
        )
        for channel, r in wide.items():
            below = r.below
            parts = sorted((p for p in counted if p["channel"] == channel), key=lambda p: p["part"])
            for i, p in enumerate(parts):
                if below + p["n"] > rank[channel]:
                    # the next value up may be the first of the next part
                    after = parts[i + 1]["lo"] if i + 1 < len(parts) else r.after
                    ranges[channel] = Range(p["lo"], p["hi"], below, p["n"], r.total, after)
                    break
                below += p["n"]
    counts = v.filter(_by_channel({c: F.col("value").between(r.lo, r.hi) for c, r in ranges.items()}) if ranges else F.lit(False))
    in_order = Window.partitionBy("channel").orderBy("value")
    upto = counts.groupBy("channel", "value").count().withColumn("upto", F.sum("count").over(in_order))
    near = upto.withColumn("next", F.lead("value").over(in_order)).withColumn(
        "rank", _by_channel({c: F.lit(int(probs[c] * (r.total - 1)) - r.below) for c, r in ranges.items()})
    )
    rows = []
    for row in near.filter("upto > rank and upto - count <= rank").collect():
        r, p = ranges[row["channel"]], probs[row["channel"]]
        low = row["value"]
        high = low if row["upto"] > row["rank"] + 1 else next((x for x in (row["next"], r.after) if x is not None), low)
        place = p * (r.total - 1)
        rows.append((row["channel"], float(p), low + (high - low) * (place - int(place)), r.total))
    return spark.createDataFrame(rows, "channel string, p double, quantile double, n long")


@dataclass(frozen=True)
class Range:
    """Values from ``lo`` to ``hi``: how many lie ``below`` and ``inside``, and the next one ``after``."""

    lo: float
    hi: float
    below: int
    inside: int
    total: int
    after: float | None = None

    def width(self, bins: int) -> float:
        return self.hi / bins - self.lo / bins

    def splits(self, bins: int) -> bool:
        """Whether equal parts of the range are still told apart by doubles."""
        return self.lo + self.width(bins) > self.lo and self.hi - self.width(bins) < self.hi


def _by_channel(choices: dict[str, Column]) -> Column:
    out = F
    for channel, choice in choices.items():
        out = out.when(F.col("channel") == channel, choice)
    return out if choices else F.lit(None)


def nominal_quantiles(nominal: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    values = channel_values(nominal, rules)
    probs = quantile_probs(rules)
    got = exact_quantiles(values, probs)
    return _all_channels(got, probs)


def approx_nominal_quantiles(nominal: DataFrame, rules=DEFAULT_RULES, accuracy: int = 10_000) -> DataFrame:
    """One-pass sketch quantiles: a rank error of at most n/accuracy (0.01% by default)."""
    values = channel_values(nominal, rules)
    probs = quantile_probs(rules)
    grid = sorted(set(probs.values()))
    idx = _by_channel({c: F.lit(grid.index(p)) for c, p in probs.items()})
    got = (
        values.withColumn("p", _by_channel({c: F.lit(p) for c, p in probs.items()}))
        .groupBy("channel")
        .agg(
            F.first("p").alias("p"),
            F.percentile_approx("value", F.array(*[F.lit(g) for g in grid]), accuracy).alias("_q"),
            F.count(F.lit(1)).alias("n"),
        )
        .withColumn("quantile", F.element_at("_q", idx.cast("int") + 1))
    )
    return _all_channels(got, probs)


def _all_channels(got: DataFrame, probs: dict[str, float]) -> DataFrame:
    spark = got.sparkSession
    base = spark.createDataFrame([(c, float(p)) for c, p in probs.items()], "channel string, p double")
    return base.join(got.drop("p"), "channel", "left").select(
        "channel", "p", "quantile", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def calibrate_thresholds(
    telemetry: DataFrame, anomalies: DataFrame, faults: DataFrame, min_false_alarms: int = 3, rules=DEFAULT_RULES
) -> DataFrame:
    """Loosen a hard limit that raised at least ``min_false_alarms`` false alarms.

    The limit moves to the nominal quantile (rounded to 2 places) only when that is less
    sensitive than the default; limits never tighten.
    """
    spark = telemetry.sparkSession
    nominal = nominal_history(telemetry, faults)
    q = nominal_quantiles(nominal, rules)
    fa = false_alarms_by_channel(anomalies, faults).withColumnRenamed("n", "n_false_alarms")
    has_ticks = telemetry.select(F.count(F.lit(1)) > 0).scalar()
    has_health = anomalies.select(F.count_if(F.col("type") == "health") > 0).scalar()
    limits = spark.createDataFrame(
        [(r.channel, r.hard, r.upper) for r in rules], "channel string, old_threshold double, upper boolean"
    )
    j = limits.join(q.select("channel", F.col("quantile").alias("nominal_quantile")), "channel", "left").join(
        fa, "channel", "left"
    )
    nfa = F.coalesce(F.col("n_false_alarms"), F.lit(0)).cast("long")
    looser = F.when(F.col("upper"), F.col("nominal_quantile") > F.col("old_threshold")).otherwise(
        F.col("nominal_quantile") < F.col("old_threshold")
    )
    reason = (
        F.when(~has_ticks, "no telemetry")
        .when(~has_health, "no health alerts")
        .when(nfa < min_false_alarms, F.format_string("%d false alarms, fewer than %d", nfa, F.lit(min_false_alarms)))
        .when(F.col("nominal_quantile").isNull(), "no nominal readings")
        .when(~looser, "nominal quantile is not looser than the limit")
        .otherwise(F.format_string("%d false alarms; limit moved to the nominal quantile", nfa))
    )
    move = has_ticks & has_health & (nfa >= min_false_alarms) & F.col("nominal_quantile").isNotNull() & looser
    new = F.when(move, F.round("nominal_quantile", 2)).otherwise(F.col("old_threshold"))
    return j.select(
        "channel", "old_threshold", new.alias("new_threshold"), "nominal_quantile", nfa.alias("n_false_alarms"),
        (new != F.col("old_threshold")).alias("changed"), reason.alias("reason"),
    )


def store_limits(calibrated: DataFrame, path: str) -> None:
    """Store calibrated limits where detectors read them when they start."""
    calibrated.select("channel", F.col("new_threshold").alias("hard")).coalesce(1).write.mode("overwrite").parquet(path)


def load_rules(spark, path: str, rules=DEFAULT_RULES):
    """Rules with the stored limits in place; a channel not stored keeps its default.

    The limits table has one row per channel, so reading it on the driver is bounded.
    """
    rows = spark.read.parquet(path).select("channel", "hard").collect()
    return rules_with({r["channel"]: r["hard"] for r in rows}, rules)

