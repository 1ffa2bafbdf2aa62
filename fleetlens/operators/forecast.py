"""Time-to-failure forecasting: 5-second resampling, linear gap filling, least-squares trends.

Every step is an aggregation or a window keyed by one series (robot key and channel):

* ``resample_mean`` is a plain ``groupBy`` with map-side partial averages, so a robot that
  sends a third of all ticks is pre-aggregated in every task before the shuffle.
* ``interpolate_gaps`` works on bucket means, whose count grows with time span, not with
  tick volume. Each bucket looks at its successor with ``lead`` and emits itself plus the
  missing buckets up to that successor, so gaps are filled without any join.
* ``linear_trend`` uses Spark's ``regr_slope`` / ``regr_intercept`` aggregates, grouped by
  the same keys as the window, so Catalyst reuses the window's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.functions.columns import clean

BUCKET_MS = 5000

# Forecast channels: critical value, the direction that leads to failure, and the minimum
# first-to-last slope per minute a series must show before a line is fitted.
CRITICAL = {
    "motor_temp": (85.0, "above", 0.5),
    "motor_current": (4.5, "above", 0.05),
    "battery_pct": (10.0, "below", -2.0),
}
FORECAST_CHANNELS = tuple(CRITICAL)
LOOKBACK_MS = 300_000
MIN_BUCKETS = 12
HORIZON_S = 1800.0
MODEL_NAME = "linear least squares"


def channel_rows(telemetry: DataFrame, keys: list[str], channels=FORECAST_CHANNELS) -> DataFrame:
    """One row per tick and channel with a usable value (non-null and not NaN)."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("channel"), clean(c).alias("value")) for c in channels])
    ).alias("cv")
    return (
        telemetry.select(*keys, "ts", stacked)
        .select(*keys, "ts", "cv.channel", "cv.value")
        .filter(F.col("value").isNotNull())
    )


def resample_mean(telemetry: DataFrame, keys=("run_id", "robot_id"), channels=FORECAST_CHANNELS) -> DataFrame:
    """Mean and count of each series' values per tumbling 5 s bucket; empty buckets have no row."""
    keys = list(keys)
    rows = channel_rows(telemetry, keys, channels)
    return (
        rows.groupBy(*keys, "channel", (F.floor(F.col("ts") / BUCKET_MS) * BUCKET_MS).cast("long").alias("bucket_ts"))
        .agg(F.avg("value").alias("mean"), F.count("value").alias("n"))
    )


def interpolate_gaps(buckets: DataFrame, keys=("run_id", "robot_id")) -> DataFrame:
    """Every bucket from each series' first to last, missing ones filled on the straight line
    between their neighbours (``filled`` true)."""
    keys = list(keys)
    w = Window.partitionBy(*keys, "channel").orderBy("bucket_ts")
    nxt = buckets.select(
        *keys,
        "channel",
        "bucket_ts",
        "mean",
        F.lead("bucket_ts").over(w).alias("next_ts"),
        F.lead("mean").over(w).alias("next_mean"),
    )
    # buckets strictly between this one and the next existing one
    gap_end = F.coalesce(F.col("next_ts") - BUCKET_MS, F.col("bucket_ts"))
    steps = F.sequence(F.col("bucket_ts"), F.greatest(gap_end, F.col("bucket_ts")), F.lit(BUCKET_MS).cast("long"))
    exploded = nxt.select(*keys, "channel", "bucket_ts", "mean", "next_ts", "next_mean", F.explode(steps).alias("b"))
    frac = (F.col("b") - F.col("bucket_ts")) / (F.col("next_ts") - F.col("bucket_ts"))
    is_fill = F.col("b") != F.col("bucket_ts")
    return exploded.select(
        *keys,
        "channel",
        F.col("b").alias("bucket_ts"),
        F.when(is_fill, F.col("mean") + (F.col("next_mean") - F.col("mean")) * frac).otherwise(F.col("mean")).alias("mean"),
        is_fill.alias("filled"),
    )


def linear_trend(filled: DataFrame, keys=("run_id", "robot_id")) -> DataFrame:
    """Least-squares line ``mean = intercept + slope_per_s * s`` per series, s in seconds since
    its first bucket; a one-bucket series has a null line."""
    keys = list(keys)
    first = F.min("bucket_ts").over(Window.partitionBy(*keys, "channel"))
    rel = filled.withColumn("s", (F.col("bucket_ts") - first) / 1000.0)
    return rel.groupBy(*keys, "channel").agg(*trend_aggs()).select(
        *keys, "channel", "n_points", "slope_per_s", "intercept"
    )


def trend_aggs() -> list[Column]:
    """Aggregates over (s, mean) rows of one series: count, least-squares line, and the first
    and last points."""
    one = F.count("*") <= 1
    return [
        F.count("*").alias("n_points"),
        F.when(one, None).otherwise(F.regr_slope("mean", "s")).alias("slope_per_s"),
        F.when(one, None).otherwise(F.regr_intercept("mean", "s")).alias("intercept"),
        F.min("bucket_ts").alias("first_ts"),
        F.max("bucket_ts").alias("last_ts"),
        F.min_by("mean", "bucket_ts").alias("first_mean"),
        F.max_by("mean", "bucket_ts").alias("last_mean"),
    ]


def forecast_failures(telemetry: DataFrame, now_ms: int, run_id: str | None) -> DataFrame:
    """One forecast per robot and channel of ``run_id`` whose trend over the five minutes up
    to ``now_ms`` reaches the channel's critical value within the next 30 minutes."""
    keys = ["robot_id"]
    if "run_id" not in telemetry.columns:
        telemetry = telemetry.withColumn("run_id", F.lit(None).cast("string"))
    scope = telemetry.filter(
        F.col("run_id").eqNullSafe(F.lit(run_id).cast("string"))
        & (F.col("ts") >= F.lit(now_ms - LOOKBACK_MS))
        & (F.col("ts") <= F.lit(now_ms))
    )
    filled = interpolate_gaps(resample_mean(scope, keys), keys)
    first = F.min("bucket_ts").over(Window.partitionBy(*keys, "channel"))
    fits = filled.withColumn("s", (F.col("bucket_ts") - first) / 1000.0).groupBy(*keys, "channel").agg(*trend_aggs())
    return crossings(fits).select(
        F.lit(now_ms).cast("long").alias("predicted_at_ts"),
        "robot_id",
        F.lit(run_id).cast("string").alias("run_id"),
        "channel",
        F.col("last_mean").alias("current_value"),
        "slope_per_min",
        critical_value().alias("critical_threshold"),
        "predicted_crossing_ts",
        ((F.col("predicted_crossing_ts") - F.lit(now_ms)) / 1000.0).alias("lead_time_s"),
        "n_points",
        F.lit(MODEL_NAME).alias("model"),
    )


def critical_value() -> Column:
    return _by_channel({c: v[0] for c, v in CRITICAL.items()})


def crossings(fits: DataFrame) -> DataFrame:
    """The series of ``fits`` (columns of ``trend_aggs``) whose trend leads to failure within the
    horizon, with ``slope_per_min`` and ``predicted_crossing_ts``."""
    min_slope = _by_channel({c: v[2] for c, v in CRITICAL.items()})
    rising = _by_channel({c: v[1] == "above" for c, v in CRITICAL.items()})
    minutes = (F.col("last_ts") - F.col("first_ts")) / 60000.0
    slope_per_min = (F.col("last_mean") - F.col("first_mean")) / minutes
    trending = F.when(min_slope > 0, slope_per_min >= min_slope).otherwise(slope_per_min <= min_slope)
    b = F.col("slope_per_s")
    toward = F.when(rising, b > 0).otherwise(b < 0)
    t_cross = (critical_value() - F.col("intercept")) / b
    crossing = F.col("first_ts") + F.round(t_cross * 1000.0, 6).cast("long")
    return (
        fits.filter((F.col("n_points") >= MIN_BUCKETS) & (minutes > 0))
        .withColumn("slope_per_min", slope_per_min)
        .filter(trending & (b != 0) & toward)
        .withColumn("t_cross", t_cross)
        .filter((F.col("t_cross") >= 0) & (F.col("t_cross") <= HORIZON_S))
        .withColumn("predicted_crossing_ts", crossing)
    )


#: Units per second by which a test ramp drives each channel towards its critical value.
RAMP_RATES = {"motor_temp": 0.1, "motor_current": 0.006, "battery_pct": -0.1}


def ramp_errors(nominal: DataFrame, rates: dict[str, float] = RAMP_RATES) -> DataFrame:
    """Forecasts on ramps whose true crossing is known, one a robot key, channel and five minutes.

    ``nominal`` holds ticks without faults. In every five minutes of a robot each channel's own
    trend is taken out and replaced by a ramp of the given rate from the same level, so the sensor's
    noise and gaps stay. The forecast is made at the end. Ramps that are critical by then are left
    out; those without a forecast have a null prediction.
    """
    keys = ["run_id", "robot_id", "start_ts"]
    ticks = nominal.where("ts is not null").withColumn("start_ts", (F.floor(F.col("ts") / LOOKBACK_MS) * LOOKBACK_MS).cast("long"))
    slot, s = Window.partitionBy(*keys), (F.col("ts") - F.col("start_ts")) / 1000.0
    ticks = ticks.select(*keys, "ts", s.alias("s"), *[clean(c).alias(c) for c in rates])
    for c in rates:
        # a single reading has no trend
        slope = F.coalesce(F.regr_slope(c, "s").over(slot), F.lit(0.0))
        ticks = ticks.withColumn(f"{c}_slope", slope).withColumn(f"{c}_level", F.avg(F.col(c) - F.col(f"{c}_slope") * F.col("s")).over(slot))
    ramps = ticks.withColumns({c: F.col(c) + (F.lit(rate) - F.col(f"{c}_slope")) * F.col("s") for c, rate in rates.items()})
    known = F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.lit(rate).alias("rate_per_s"), F.col(c).alias("level")) for c, rate in rates.items()]))
    plan = ticks.groupBy(*keys).agg(*[F.first(f"{c}_level").alias(c) for c in rates]).select(*keys, known.alias("k")).select(*keys, "k.*")
    seen_s = LOOKBACK_MS / 1000.0
    plan = plan.withColumn("expected_lead_time_s", (critical_value() - F.col("level")) / F.col("rate_per_s") - seen_s).where("expected_lead_time_s > 0")

    filled = interpolate_gaps(resample_mean(ramps, keys, tuple(rates)), keys)
    first = F.min("bucket_ts").over(Window.partitionBy(*keys, "channel"))
    fits = filled.withColumn("s", (F.col("bucket_ts") - first) / 1000.0).groupBy(*keys, "channel").agg(*trend_aggs())
    found = crossings(fits).select(*[F.col(k).alias(f"_{k}") for k in (*keys, "channel")], "predicted_crossing_ts")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*keys, "channel")]
    now = F.col("start_ts") + LOOKBACK_MS
    lead = (F.col("predicted_crossing_ts") - now) / 1000.0
    return plan.join(found, same, "left").select(
        "run_id", "robot_id", "channel", now.alias("predicted_at_ts"), "rate_per_s", "expected_lead_time_s",
        lead.alias("predicted_lead_time_s"), (lead - F.col("expected_lead_time_s")).alias("error_s"),
    )


def forecast_instant(telemetry: DataFrame) -> tuple[int | None, str | None]:
    """The default forecast instant and run: the largest ts and its run (ties to the greatest)."""
    if "run_id" not in telemetry.columns:
        row = telemetry.agg(F.max("ts").alias("now")).first()
        return row["now"], None
    row = telemetry.agg(
        F.max("ts").alias("now"), F.max_by("run_id", F.struct("ts", "run_id")).alias("run")
    ).first()
    return row["now"], row["run"]


def _by_channel(values: dict) -> Column:
    expr = None
    for c, v in values.items():
        expr = (F.when if expr is None else expr.when)(F.col("channel") == c, F.lit(v))
    return expr
