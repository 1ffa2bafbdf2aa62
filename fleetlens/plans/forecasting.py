"""Forecasting jobs: resampled series, gap filling, trends and time-to-failure forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import backtest as BT
from fleetlens.operators import forecast as FC
from fleetlens.sources.tables import Tables, scratch_dir

_CHANNEL_ROWS = """
cr AS (SELECT run_id, robot_id, ts, 'motor_temp' AS channel, motor_temp AS value FROM telemetry
       UNION ALL SELECT run_id, robot_id, ts, 'motor_current', motor_current FROM telemetry
       UNION ALL SELECT run_id, robot_id, ts, 'battery_pct', battery_pct FROM telemetry)
"""
RESAMPLE_MEAN_SQL = f"""
WITH {_CHANNEL_ROWS}
SELECT run_id, robot_id, channel, CAST(floor(ts / 5000) * 5000 AS BIGINT) AS bucket_ts,
       avg(value) AS mean, count(*) AS n
FROM cr WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY run_id, robot_id, channel, CAST(floor(ts / 5000) * 5000 AS BIGINT)
"""
INTERPOLATE_GAPS_SQL = f"""
WITH rs AS ({RESAMPLE_MEAN_SQL}),
span AS (SELECT run_id, robot_id, channel, min(bucket_ts) AS lo, max(bucket_ts) AS hi FROM rs
         GROUP BY run_id, robot_id, channel),
grid AS (SELECT run_id, robot_id, channel, unnest(generate_series(lo, hi, 5000)) AS bucket_ts FROM span),
j AS (SELECT g.run_id, g.robot_id, g.channel, g.bucket_ts, r.mean FROM grid g LEFT JOIN rs r
      ON r.run_id IS NOT DISTINCT FROM g.run_id AND r.robot_id = g.robot_id AND r.channel = g.channel
      AND r.bucket_ts = g.bucket_ts),
nb AS (SELECT *,
  last_value(CASE WHEN mean IS NOT NULL THEN bucket_ts END IGNORE NULLS) OVER w1 AS pts,
  last_value(mean IGNORE NULLS) OVER w1 AS pm,
  first_value(CASE WHEN mean IS NOT NULL THEN bucket_ts END IGNORE NULLS) OVER w2 AS nts,
  first_value(mean IGNORE NULLS) OVER w2 AS nm
  FROM j WINDOW
  w1 AS (PARTITION BY run_id, robot_id, channel ORDER BY bucket_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  w2 AS (PARTITION BY run_id, robot_id, channel ORDER BY bucket_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT run_id, robot_id, channel, bucket_ts,
       CASE WHEN mean IS NOT NULL THEN mean ELSE pm + (nm - pm) * (bucket_ts - pts) / (nts - pts) END AS mean,
       mean IS NULL AS filled
FROM nb
"""
LINEAR_TREND_SQL = f"""
WITH f AS ({INTERPOLATE_GAPS_SQL}),
s AS (SELECT *, (bucket_ts - min(bucket_ts) OVER (PARTITION BY run_id, robot_id, channel)) / 1000.0 AS s FROM f)
SELECT run_id, robot_id, channel, count(*) AS n_points,
       CASE WHEN count(*) > 1 THEN regr_slope(mean, s) END AS slope_per_s,
       CASE WHEN count(*) > 1 THEN regr_intercept(mean, s) END AS intercept
FROM s GROUP BY run_id, robot_id, channel
"""
FORECAST_FAILURES_SQL = """
WITH pick AS (SELECT ts AS now, run_id AS run FROM telemetry ORDER BY ts DESC, run_id DESC NULLS LAST LIMIT 1),
scope AS (SELECT t.* FROM telemetry t, pick
          WHERE t.run_id IS NOT DISTINCT FROM pick.run AND t.ts BETWEEN pick.now - 300000 AND pick.now),
cr AS (SELECT robot_id, ts, 'motor_temp' AS channel, motor_temp AS value FROM scope
       UNION ALL SELECT robot_id, ts, 'motor_current', motor_current FROM scope
       UNION ALL SELECT robot_id, ts, 'battery_pct', battery_pct FROM scope),
rs AS (SELECT robot_id, channel, CAST(floor(ts / 5000) * 5000 AS BIGINT) AS bucket_ts, avg(value) AS mean
       FROM cr WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
span AS (SELECT robot_id, channel, min(bucket_ts) AS lo, max(bucket_ts) AS hi FROM rs GROUP BY ALL),
grid AS (SELECT robot_id, channel, lo, unnest(generate_series(lo, hi, 5000)) AS bucket_ts FROM span),
j AS (SELECT g.robot_id, g.channel, g.lo, g.bucket_ts, r.mean FROM grid g LEFT JOIN rs r
      USING (robot_id, channel, bucket_ts)),
nb AS (SELECT *,
  last_value(CASE WHEN mean IS NOT NULL THEN bucket_ts END IGNORE NULLS) OVER w1 AS pts,
  last_value(mean IGNORE NULLS) OVER w1 AS pm,
  first_value(CASE WHEN mean IS NOT NULL THEN bucket_ts END IGNORE NULLS) OVER w2 AS nts,
  first_value(mean IGNORE NULLS) OVER w2 AS nm
  FROM j WINDOW
  w1 AS (PARTITION BY robot_id, channel ORDER BY bucket_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  w2 AS (PARTITION BY robot_id, channel ORDER BY bucket_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
f AS (SELECT robot_id, channel, lo, bucket_ts, (bucket_ts - lo) / 1000.0 AS s,
        CASE WHEN mean IS NOT NULL THEN mean ELSE pm + (nm - pm) * (bucket_ts - pts) / (nts - pts) END AS mean
      FROM nb),
fit AS (SELECT robot_id, channel, min(lo) AS first_ts, max(bucket_ts) AS last_ts, count(*) AS n_points,
          regr_slope(mean, s) AS b, regr_intercept(mean, s) AS a,
          arg_min(mean, bucket_ts) AS first_mean, arg_max(mean, bucket_ts) AS last_mean
        FROM f GROUP BY robot_id, channel),
c AS (SELECT *, CASE channel WHEN 'motor_temp' THEN 85.0 WHEN 'motor_current' THEN 4.5 ELSE 10.0 END AS crit,
        CASE channel WHEN 'motor_temp' THEN 0.5 WHEN 'motor_current' THEN 0.05 ELSE -2.0 END AS min_slope,
        (last_mean - first_mean) / ((last_ts - first_ts) / 60000.0) AS slope_per_min
      FROM fit WHERE n_points >= 12 AND last_ts > first_ts),
ok AS (SELECT *, (crit - a) / b AS t FROM c
       WHERE (CASE WHEN min_slope > 0 THEN slope_per_min >= min_slope ELSE slope_per_min <= min_slope END)
         AND b <> 0 AND (CASE WHEN channel = 'battery_pct' THEN b < 0 ELSE b > 0 END))
SELECT pick.now AS predicted_at_ts, robot_id, pick.run AS run_id, channel, last_mean AS current_value,
       slope_per_min, crit AS critical_threshold,
       first_ts + CAST(trunc(round(1000 * t, 6)) AS BIGINT) AS predicted_crossing_ts,
       (first_ts + CAST(trunc(round(1000 * t, 6)) AS BIGINT) - pick.now) / 1000.0 AS lead_time_s,
       n_points, 'linear least squares' AS model
FROM ok, pick WHERE t >= 0 AND t <= 1800
"""


def resample_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling 5 s mean and count per robot, channel and bucket."""
    return FC.resample_mean(Tables(spark, tables_dir).telemetry)


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resampled series with empty buckets filled linearly."""
    return FC.interpolate_gaps(FC.resample_mean(Tables(spark, tables_dir).telemetry))


def linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line through each filled series."""
    return FC.linear_trend(FC.interpolate_gaps(FC.resample_mean(Tables(spark, tables_dir).telemetry)))


def forecast_failures(
    spark: SparkSession,
    tables_dir: str,
    now_ms: int | None = None,
    run_id: str | None = None,
    out_path: str | None = None,
    explicit_run: bool = False,
) -> DataFrame:
    """One forecast pass over the telemetry history.

    ``now_ms`` defaults to the newest tick and ``run_id`` to that tick's run; with
    ``explicit_run`` a ``run_id`` of None means the ticks without a run. With
    ``out_path`` the pass is appended to the predictions table there; an empty pass
    writes nothing. Passes can be repeated as the history grows.
    """
    telemetry = Tables(spark, tables_dir).telemetry
    return forecast_pass(telemetry, now_ms, run_id, out_path, explicit_run=explicit_run)


def forecast_pass(
    telemetry: DataFrame,
    now_ms: int | None = None,
    run_id: str | None = None,
    out_path: str | None = None,
    explicit_run: bool = False,
) -> DataFrame:
    default_now, default_run = FC.forecast_instant(telemetry)
    if default_now is None:
        now_ms = 0
    if now_ms is None:
        now_ms = default_now
    if run_id is None and not explicit_run:
        run_id = default_run
    out = FC.forecast_failures(telemetry, int(now_ms), run_id)
    if out_path:
        append_nonempty(out, out_path)
    return out


def append_nonempty(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` unless it has no rows."""
    df = df.cache()
    if not df.isEmpty():
        df.write.mode("append").parquet(path)
    df.unpersist()


def backtest_forecasts(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Every forecast that the history of each run would have given, and when the channel really
    became critical. The rows and the errors per channel (CSV) are stored under ``out_path``."""
    out_path = out_path or scratch_dir(spark, "backtest")
    tested = BT.backtest(spark, Tables(spark, tables_dir).telemetry, scratch_dir(spark, "backtest-sums"))
    tested.write.parquet(f"{out_path}/forecasts")
    tested = spark.read.parquet(f"{out_path}/forecasts")
    BT.errors_by_channel(tested).coalesce(1).write.option("header", True).csv(f"{out_path}/errors")
    return tested
