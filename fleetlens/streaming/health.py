"""Continuous health monitoring: every tick is scored once, for the alerts and the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.rules import threshold_reasons
from fleetlens.operators.health import FEED_COLUMNS, HEALTH_COLUMNS
from fleetlens.plans import outliers
from fleetlens.sources.tables import Tables, read_sink, scratch_dir
from fleetlens.streaming.detectors import tick_stream


def monitor_health(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    out_path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Health alerts of the tick stream, from hard limits and the outlier model.

    Each micro-batch is scored once and written twice: flagged ticks to ``<out>/alerts``, and
    every tick without the commanded speeds, with a ``health_anomaly`` flag, to
    ``<out>/fleet_state``. Both are overwritten under the batch's id, so a batch replayed
    after a failure adds nothing. Repeated ticks give repeated alerts. Returns all alerts so
    far.
    """
    out_path = out_path or scratch_dir(spark, "health")
    checkpoint = checkpoint or scratch_dir(spark, "health-checkpoint")
    flag = outliers.if_anomaly(*outliers.fit(spark, tables_dir, model_path))
    alert_columns = [*HEALTH_COLUMNS, "if_anomaly"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = flag(batch.withColumn("threshold_reasons", threshold_reasons()))
        unhealthy = (F.size("threshold_reasons") > 0) | (F.col("if_anomaly") == 1)
        scored = scored.select("*", F.lit("health").alias("type"), unhealthy.alias("health_anomaly")).persist()
        try:
            if scored.isEmpty():
                return
            alerts = scored.filter("health_anomaly").select(*alert_columns)
            alerts.write.mode("overwrite").parquet(f"{out_path}/alerts/batch={batch_id}")
            feed = scored.select(*FEED_COLUMNS, "health_anomaly")
            feed.write.mode("overwrite").parquet(f"{out_path}/fleet_state/batch={batch_id}")
        finally:
            scored.unpersist()

    path = Tables(spark, tables_dir).path("telemetry")
    query = (
        tick_stream(spark, path).writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    schema = (
        "type string, ts long, robot_id string, run_id string, threshold_reasons array<string>, "
        "motor_temp double, motor_current double, battery_pct double, if_anomaly int"
    )
    return read_sink(spark, f"{out_path}/alerts", spark.createDataFrame([], schema)).select(*alert_columns)
