"""Failure forecasts replayed over the history, every pass of every run at once.

A pass looks at the five minutes before it, and passes are 20 seconds apart, so a reading belongs
to fifteen of them. Nothing is copied once a pass: ticks are added up per 5-second bucket, and the
sums behind a least-squares line over gap-filled buckets come from running totals, of which a pass
takes the difference between its last and its first bucket.

The two outermost buckets of a pass are cut by its start and its end. All passes of a run cut
buckets at the same place, so each bucket keeps the part before and the part behind the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import ROBOT_KEY, clean
from fleetlens.functions.scans import DEFAULT_CHUNK_MS, with_halo
from fleetlens.operators.forecast import BUCKET_MS, CRITICAL, HORIZON_S, LOOKBACK_MS, MIN_BUCKETS, _by_channel

PASS_MS = 20_000
SERIES = (*ROBOT_KEY, "channel")
HORIZON_MS = int(1000 * HORIZON_S)
STEP_S = BUCKET_MS / 1000


def reached(value: Column, critical: float, direction: str) -> Column:
    return value >= critical if direction == "above" else value <= critical


def bucket_sums(telemetry: DataFrame, runs: DataFrame) -> DataFrame:
    """Per robot key, channel and bucket: mean, ``until`` and ``since`` the cut (both hold a tick
    exactly on it), and the first ticks before and behind the cut that reached the critical value.

    ``runs`` has (run, start, end); passes take place at start + k * ``PASS_MS``.
    """
    ticks = telemetry.where("ts is not null").join(runs, telemetry["run_id"].eqNullSafe(runs["run"]))
    ticks = ticks.withColumns({"cut": F.pmod("start", F.lit(BUCKET_MS)), "at": F.pmod("ts", F.lit(BUCKET_MS))})
    sums = []
    for channel, (critical, direction, _) in CRITICAL.items():
        value = clean(channel)
        critical_ts = F.when(reached(value, critical, direction), F.col("ts"))
        sums.append(
            F.struct(
                F.lit(channel).alias("channel"),
                F.avg(value).alias("mean"),
                F.avg(F.when(F.col("at") <= F.col("cut"), value)).alias("until"),
                F.avg(F.when(F.col("at") >= F.col("cut"), value)).alias("since"),
                F.min(F.when(F.col("at") < F.col("cut"), critical_ts)).alias("critical_before"),
                F.min(F.when(F.col("at") >= F.col("cut"), critical_ts)).alias("critical_behind"),
            )
        )
    keys = [*ROBOT_KEY, "start", "end", "cut", (F.col("ts") - F.col("at")).alias("bucket")]
    per_bucket = ticks.groupBy(*keys).agg(F.array(*sums).alias("all"))
    return per_bucket.select(*ROBOT_KEY, "start", "end", "cut", "bucket", F.explode("all").alias("s")).select(
        *ROBOT_KEY, "start", "end", "cut", "bucket", "s.*"
    ).where("mean is not null")


def segment(a: Column, b: Column, steps: Column, x: Column) -> tuple[Column, Column]:
    """Sums of y and x * y over the ``steps`` points behind the first one of a straight line from
    ``a`` to ``b``, the first one standing at ``x`` seconds."""
    slope = F.try_divide(b - a, steps)
    y = steps * a + slope * steps * (steps + 1) / 2
    xy = x * y + STEP_S * (a * steps * (steps + 1) / 2 + slope * steps * (steps + 1) * (2 * steps + 1) / 6)
    return F.coalesce(y, F.lit(0.0)), F.coalesce(xy, F.lit(0.0))


def passes(buckets: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Each series' passes with at least ``MIN_BUCKETS`` points: ``now``, the ``first`` and the
    ``last`` bucket that hold readings of the pass, with the running totals next to them.

    Series are cut into hours; an hour sees the buckets that its first passes look back at.
    """
    rows = with_halo(buckets, "bucket", chunk_ms, LOOKBACK_MS + 2 * BUCKET_MS)
    in_time = Window.partitionBy(*SERIES, "_chunk").orderBy("bucket")
    origin = F.col("_chunk") * chunk_ms
    rows = rows.withColumns({"x": (F.col("bucket") - origin) / 1000.0, "steps": (F.col("bucket") - F.lag("bucket").over(in_time)) / BUCKET_MS})
    y, xy = segment(F.lag("mean").over(in_time), F.col("mean"), F.col("steps"), F.lag("x").over(in_time))
    rows = rows.withColumns({"y": y, "xy": xy})
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"sum_y": F.sum("y").over(so_far), "sum_xy": F.sum("xy").over(so_far)})
    point = F.struct("x", "mean", "sum_y", "sum_xy")
    # the first pass that sees the bucket at its end, and the last that sees it at its start
    seen_from = F.col("bucket") + F.col("cut") + F.when(F.col("until").isNull(), BUCKET_MS).otherwise(0)
    seen_until = F.col("bucket") + F.col("cut") + LOOKBACK_MS - F.when(F.col("since").isNull(), BUCKET_MS).otherwise(0)
    rows = rows.withColumns(
        {"before": F.lag(point).over(in_time), "behind": F.lead(point).over(in_time), "seen_from": seen_from, "seen_until": seen_until}
    )
    rows = rows.withColumn("next_from", F.lead("seen_from").over(in_time))
    low = F.greatest("seen_from", origin, F.col("start") + PASS_MS)
    high = F.least(
        F.col("next_from") - 1, origin + chunk_ms - 1, "end",
        F.col("bucket") + F.col("cut") + LOOKBACK_MS - (MIN_BUCKETS - 1) * BUCKET_MS,
    )
    k_low, k_high = F.ceil((low - F.col("start")) / PASS_MS), F.floor((high - F.col("start")) / PASS_MS)
    times = F.when(k_low <= k_high, F.transform(F.sequence(k_low, k_high), lambda k: F.col("start") + k * PASS_MS))
    # every bucket and every pass that it is last in, in one descending line: the bucket that a pass
    # meets last before itself is the first one it holds
    events = rows.select(
        *SERIES, "_chunk", F.struct("bucket", "cut", "x", "mean", "until", "since", "before", "behind").alias("b"), "seen_until",
        F.explode(F.concat(F.array(F.lit(None).cast("long")), F.coalesce(times, F.array().cast("array<bigint>")))).alias("now"),
    )
    at = F.coalesce("now", "seen_until")
    backwards = Window.partitionBy(*SERIES, "_chunk").orderBy(F.desc("at"), F.col("now").isNotNull(), F.desc("b.bucket"))
    first = F.last(F.when(F.col("now").isNull(), F.col("b")), ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    found = events.withColumn("at", at).withColumn("first", first).where("now is not null")
    return found.select(*SERIES, "now", "first", F.col("b").alias("last")).where(
        F.col("last.bucket") - F.col("first.bucket") >= (MIN_BUCKETS - 1) * BUCKET_MS
    )


def forecasts(found: DataFrame) -> DataFrame:
    """The forecast of every pass whose trend reaches the critical value within the horizon."""
    now, first, last = F.col("now"), F.col("first"), F.col("last")
    # the outermost buckets count only as far as the pass sees them
    start_mean = F.when(first["bucket"] == now - first["cut"] - LOOKBACK_MS, first["since"]).otherwise(first["mean"])
    end_mean = F.when(last["bucket"] == now - last["cut"], last["until"]).otherwise(last["mean"])
    rows = found.select(*SERIES, "now", "first", "last", start_mean.alias("a"), end_mean.alias("b"))
    a, b = F.col("a"), F.col("b")
    n = (last["bucket"] - first["bucket"]) / BUCKET_MS + 1  # gaps are filled

    # points behind the first: up to the next bucket, between the totals, and from the one before the last
    near = first["behind"]["x"] == last["x"]
    y1, xy1 = segment(a, F.when(near, b).otherwise(first["behind"]["mean"]), (first["behind"]["x"] - first["x"]) / STEP_S, first["x"])
    y2, xy2 = segment(last["before"]["mean"], b, (last["x"] - last["before"]["x"]) / STEP_S, last["before"]["x"])
    y_sum = a + y1 + F.when(near, 0.0).otherwise(y2 + last["before"]["sum_y"] - first["behind"]["sum_y"])
    xy_sum = first["x"] * a + xy1 + F.when(near, 0.0).otherwise(xy2 + last["before"]["sum_xy"] - first["behind"]["sum_xy"])
    rows = rows.withColumns({"n": n, "y_sum": y_sum, "xy_sum": xy_sum - first["x"] * y_sum})
    # seconds since the first bucket are 0, 5, 10, ...
    x_sum = STEP_S * F.col("n") * (F.col("n") - 1) / 2
    xx_sum = STEP_S**2 * F.col("n") * (F.col("n") - 1) * (2 * F.col("n") - 1) / 6
    # Spark may divide before it leaves out too short series, hence try_divide
    slope = F.try_divide(F.col("n") * F.col("xy_sum") - x_sum * F.col("y_sum"), F.col("n") * xx_sum - x_sum * x_sum)
    rows = rows.withColumn("slope", slope).withColumn("intercept", (F.col("y_sum") - F.col("slope") * x_sum) / F.col("n"))

    critical = _by_channel({c: v[0] for c, v in CRITICAL.items()})
    gate = _by_channel({c: v[2] for c, v in CRITICAL.items()})
    per_minute = F.try_divide(b - a, (last["bucket"] - first["bucket"]) / 60_000)
    trending = F.when(gate > 0, (per_minute >= gate) & (F.col("slope") > 0)).otherwise((per_minute <= gate) & (F.col("slope") < 0))
    rows = rows.where(trending).withColumn("t", F.try_divide(critical - F.col("intercept"), F.col("slope"))).where(F.col("t").between(0, HORIZON_S))
    crossing = first["bucket"] + F.round(F.col("t") * 1000, 6).cast("long")
    return rows.select(*SERIES, F.col("now").alias("predicted_at_ts"), crossing.alias("predicted_crossing_ts")).withColumn(
        "lead_time_s", (F.col("predicted_crossing_ts") - F.col("predicted_at_ts")) / 1000.0
    )


def with_outcome(predicted: DataFrame, buckets: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """``predicted`` with ``actual_ts``, the first critical reading within the horizon, and the
    error of the forecast in seconds, positive when it came too late."""
    critical = buckets.select(*SERIES, F.explode(F.array("critical_before", "critical_behind")).alias("at")).where("at is not null")
    hour = F.floor(F.col("at") / chunk_ms)
    early = F.col("at") < hour * chunk_ms + HORIZON_MS  # forecasts of the hour before can mean it too
    critical = critical.withColumn("chunk", F.explode(F.when(early, F.array(hour, hour - 1)).otherwise(F.array(hour))))
    asked = predicted.withColumns({"at": F.col("predicted_at_ts"), "chunk": F.floor(F.col("predicted_at_ts") / chunk_ms)})
    both = asked.unionByName(critical, allowMissingColumns=True)
    is_forecast = F.col("predicted_at_ts").isNotNull()
    backwards = Window.partitionBy(*SERIES, "chunk").orderBy(F.desc("at"), is_forecast).rowsBetween(Window.unboundedPreceding, 0)
    following = F.last(F.when(~is_forecast, F.col("at")), ignorenulls=True).over(backwards)
    rows = both.withColumn("next", following).where(is_forecast)
    actual = F.when(F.col("next") <= F.col("predicted_at_ts") + HORIZON_MS, F.col("next"))
    return rows.select(
        *SERIES, "predicted_at_ts", "predicted_crossing_ts", "lead_time_s", actual.alias("actual_ts"),
        ((F.col("predicted_crossing_ts") - actual) / 1000.0).alias("error_s"),
    )


def backtest(spark: SparkSession, telemetry: DataFrame, folder: str) -> DataFrame:
    """Forecasts of all passes of all runs, with what came of them. A null run is one run.

    Runs and bucket sums are written under ``folder``: Spark then knows how small the runs are, and
    the sums serve both the forecasts and their outcome.
    """
    telemetry.groupBy(F.col("run_id").alias("run")).agg(F.min("ts").alias("start"), F.max("ts").alias("end")).write.parquet(f"{folder}/runs")
    bucket_sums(telemetry, spark.read.parquet(f"{folder}/runs")).write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    return with_outcome(forecasts(passes(buckets)), buckets)


def errors_by_channel(tested: DataFrame) -> DataFrame:
    """Per channel: forecasts, mean absolute error, and forecasts that nothing came of."""
    return tested.groupBy("channel").agg(
        F.count("*").alias("forecasts"), F.avg(F.abs("error_s")).alias("mean_abs_error_s"), F.count_if(F.col("actual_ts").isNull()).alias("unmatched")
    )
