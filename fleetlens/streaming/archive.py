"""Continuous archiving of broker records and a live fleet table, all restart-safe.

The archives use ``foreachBatch``: every micro-batch writes its output under its own batch id
with overwrite, so a batch replayed after a failure rewrites the same files instead of
adding rows, and the checkpoint records which input files were taken.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import fleet as FL
from fleetlens.sources import messages as MS
from fleetlens.sources.tables import Tables, read_sink, scratch_dir
from fleetlens.streaming.detectors import take_arrived, tick_stream, watermark_ms


def archive_topics(
    spark: SparkSession,
    tables_dir: str,
    archive_path: str | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Typed ticks of the telemetry topic, archived from the broker records stream.

    Alerts go to ``<archive>/anomalies`` partitioned by type and fault labels to
    ``<archive>/injected_faults``. Records of any topic that can't be decoded go to
    ``<archive>/quarantine`` with their offsets.
    """
    t = Tables(spark, tables_dir)
    archive_path = archive_path or scratch_dir(spark, "archive")
    fault_schema = t.injected_faults.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = MS.decoded_ticks(batch).persist()  # decoding costs more than storing
        ticks, bad_ticks = MS.split_decoded(decoded)
        alerts, bad_alerts = MS.split_decoded(MS.decoded_alerts(batch))
        faults = MS.with_fields(batch.filter(F.col("topic") == "injected_faults"), (("fault_id", "string"),), ("fault_id",))
        labels = faults.where("ok").select("record.partition", "record.offset", F.from_json("record.value", fault_schema).alias("row"))
        ticks.write.mode("overwrite").parquet(f"{archive_path}/ticks/batch={batch_id}")
        alerts.write.mode("overwrite").partitionBy("type").parquet(f"{archive_path}/anomalies/batch={batch_id}")
        labels.select("partition", "offset", "row.*").write.mode("overwrite").parquet(f"{archive_path}/injected_faults/batch={batch_id}")
        bad = bad_ticks.unionByName(bad_alerts).unionByName(faults.where("not ok").select("record.*"))
        bad.write.mode("overwrite").parquet(f"{archive_path}/quarantine/batch={batch_id}")
        decoded.unpersist()

    _archive(spark, t.path("topic_records"), handle, checkpoint, files_per_trigger)
    like = MS.decode_ticks(t.topic_records)[0]
    # a record delivered twice by the broker (same partition and offset) is archived once
    ticks = read_sink(spark, f"{archive_path}/ticks", like).select(*like.columns)
    return ticks.dropDuplicates(["partition", "offset"])


def _archive(spark: SparkSession, path: str, handle, checkpoint: str | None, files_per_trigger: int | None) -> None:
    """Give ``handle`` every micro-batch that has arrived since the checkpoint."""

    def once(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read once for all tables
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        tick_stream(spark, path, files_per_trigger).writeStream.foreachBatch(once)
        .option("checkpointLocation", checkpoint or scratch_dir(spark, "archive-checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def archive_alerts(
    spark: SparkSession,
    tables_dir: str,
    archive_path: str | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Typed alerts of the alert topic, archived from the broker records stream.

    An alert is a JSON object with a text ``type``; it goes to ``<archive>/alerts``, partitioned by
    type. Every other record of the topic goes to ``<archive>/quarantine`` with its offset. Returns
    what the stored table holds.
    """
    t = Tables(spark, tables_dir)
    archive_path = archive_path or scratch_dir(spark, "alert-archive")

    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts, bad = MS.split_decoded(MS.decoded_alerts(batch))
        alerts.write.mode("overwrite").partitionBy("type").parquet(f"{archive_path}/alerts/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{archive_path}/quarantine/batch={batch_id}")

    _archive(spark, t.path("topic_records"), handle, checkpoint, files_per_trigger)
    return read_alerts(spark, f"{archive_path}/alerts", MS.split_decoded(MS.decoded_alerts(t.topic_records))[0])


def read_alerts(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The alerts stored at ``path``, a record that was delivered twice once.

    An empty type has no folder name of its own and comes back as null, which no alert has.
    """
    stored = read_sink(spark, path, like).withColumn("type", F.coalesce("type", F.lit("")))
    return stored.select(*like.columns).dropDuplicates(["partition", "offset"])


def _latest_state_fn():
    """Per robot key: keep the latest tick, as JSON text, until the watermark has passed it.

    Equal times go to the greater tick in the order of its columns, null before all and NaN
    after all numbers.
    """
    import json

    def rank(row: str) -> list[tuple]:
        fields = json.loads(row)
        return [(0,) if (v := fields.get(c)) is None else (2,) if v == "NaN" else (1, v) for c in LATEST_ORDER]

    def fn(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        kept = state.get if state.exists else None
        for pdf in batches:
            newest = pdf.loc[pdf["ts"] == pdf["ts"].max(), ["ts", "row"]].drop_duplicates()
            for ts, row in newest.itertuples(index=False):
                if kept is None or ts > kept[0] or (ts == kept[0] and rank(row) > rank(kept[1])):
                    kept = (int(ts), row)
        state.update(kept)
        state.setTimeoutTimestamp(max(kept[0], state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"run_id": [key[0]], "robot_id": [key[1]], "ts": [kept[0]]})

    return fn


def newest_of_batches(batches):
    """Of every Arrow batch the rows with the greatest ``ts`` of their robot key, equal ones included."""
    for batch in batches:
        keys = batch.select(["run_id", "robot_id", "ts"]).to_pandas()
        newest = keys.groupby(["run_id", "robot_id"], dropna=False)["ts"].transform("max")
        yield batch.filter(pa.array((keys["ts"] == newest).to_numpy()))


LATEST_ORDER = ["motor_temp", "motor_current"]
LATEST_ORDER += [c for c in FL.FEED_COLUMNS if c not in ("ts", "run_id", "robot_id", *LATEST_ORDER)]


def stream_fleet_snapshot(spark: SparkSession, tables_dir: str, checkpoint: str | None = None, ttl_s: float = 15.0) -> DataFrame:
    """The fleet table kept up to date from the tick stream.

    The table is the stream's state: one row per robot key, its latest tick, updated in place and
    removed once the robot has been silent for over ``ttl_s`` of event time, so it never holds more
    than the live fleet. Reading it hides robots whose last action was a decommission.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    t = Tables(spark, tables_dir)
    checkpoint = checkpoint or scratch_dir(spark, "fleet-state")
    delay_ms = int(1000 * ttl_s) + 1  # a tick exactly at the limit is still live
    ticks = tick_stream(spark, t.path("telemetry")).select("run_id", "robot_id", "ts", *LATEST_ORDER)
    # few ticks can be their robot's latest; the newest of all, which sets the watermark, is among them
    ticks = ticks.mapInArrow(newest_of_batches, ticks.schema)
    ticks = ticks.withColumn("_et", F.timestamp_millis("ts")).withWatermark("_et", f"{delay_ms} milliseconds")
    rows = ticks.select("run_id", "robot_id", "ts", "_et", F.to_json(F.struct(*LATEST_ORDER)).alias("row"))
    latest = rows.groupBy("run_id", "robot_id").applyInPandasWithState(
        _latest_state_fn(), outputStructType="run_id string, robot_id string, ts long", stateStructType="ts long, row string",
        outputMode="update", timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    take_arrived(spark, latest.writeStream.format("noop").outputMode("update"), checkpoint)
    as_of = watermark_ms(spark, checkpoint) + delay_ms
    schema = t.telemetry.select(*LATEST_ORDER).schema
    stored = spark.read.format("statestore").load(checkpoint).select(
        "key.run_id", "key.robot_id", F.col("value.groupState.ts").alias("ts"), F.from_json("value.groupState.row", schema).alias("row")
    )
    live = stored.select("run_id", "robot_id", "ts", "row.*").select(*FL.FEED_COLUMNS)
    return FL.fleet_snapshot(live, t.operator_actions, as_of, ttl_s)
