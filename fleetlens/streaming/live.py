"""The whole live system as one stream over raw broker records.

Records are decoded into ticks; hard limits are judged row by row, and one stateful operator
holds everything that needs memory: per robot the warnings and stalls, per road edge the robots
that block it. One checkpoint therefore covers all detectors, and a restart resumes them at the
same record. Each micro-batch writes its tables under its own id with overwrite, so a batch that
is repeated after a failure changes nothing.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.rules import DEFAULT_RULES, any_breach
from fleetlens.operators import detect as D
from fleetlens.operators import graph as G
from fleetlens.operators import health as HE
from fleetlens.plans.detection import ANOMALY_COLUMNS, unify_anomalies
from fleetlens.sources import messages as MS
from fleetlens.sources.tables import Tables, ensure_checkpoint_dir, read_sink, scratch_dir
from fleetlens.streaming import detectors as S

TICK_COLUMNS = [name for name, _ in MS.TICK_FIELDS]
#: What the stateful operator returns; window ends are milliseconds there.
ALERT_OUT = (
    "type string, ts long, robot_id string, run_id string, window_start long, window_end long, min_dist double, "
    "max_dist double, stall_duration_s double, n_msgs long, current_edge string, robots array<string>, channel string, "
    "current_value double, critical_threshold double, lead_time_s double, n_crossings int"
)
ALERT_NAMES = [field.split()[0] for field in ALERT_OUT.split(", ")]


class StatePart:
    """One detector's share of the state that several detectors keep for a key."""

    def __init__(self, shared: dict, name: str, state):
        self.saved, self.due = shared.get(name, (None, None))
        self.exists, self.get = self.saved is not None, (self.saved,)
        self._watermark = state.getCurrentWatermarkMs()
        self.hasTimedOut = state.hasTimedOut and self.due is not None and self.due < self._watermark

    def getCurrentWatermarkMs(self) -> int:
        return self._watermark

    def update(self, saved: tuple[str]) -> None:
        self.saved, self.due = saved[0], None

    def remove(self) -> None:
        self.saved = self.due = None

    def setTimeoutTimestamp(self, due: int) -> None:
        self.due = due


def _deadlock_state_fn(window_ms: int, slide_ms: int, min_robots: int = 2):
    """Per road edge: the robots blocked on it in each window that the watermark hasn't closed."""

    def fn(key, batches, state):
        run_id, edge = key
        windows = json.loads(state.get[0]) if state.exists else {}
        closed = state.getCurrentWatermarkMs()
        for pdf in batches:
            starts = pdf["ts"] // slide_ms * slide_ms
            for back in range(0, window_ms, slide_ms):
                for (start, robot), _ in pdf.groupby([starts - back, "robot_id"]):
                    robots = windows.setdefault(str(start), [])
                    if robot not in robots:
                        robots.append(robot)
        done = sorted(int(start) for start in windows if int(start) + window_ms <= closed)
        out = [(start, sorted(windows.pop(str(start)))) for start in done]
        if windows:
            state.update((json.dumps(windows),))
            state.setTimeoutTimestamp(max(min(map(int, windows)) + window_ms, closed + 1))
        else:
            state.remove()
        for start, robots in out:
            if len(robots) >= min_robots:
                yield pd.DataFrame(
                    {"type": ["deadlock"], "run_id": [run_id], "window_start": [start], "window_end": [start + window_ms],
                     "current_edge": [edge], "robots": [robots]}
                )

    return fn


def _state_fn():
    """The state function of all detectors: keys are (kind, run, robot or edge)."""
    detectors = {
        "robot": {
            "warnings": S._warning_state_fn(DEFAULT_RULES, 3, 60_000, D.GAP_MS),
            "stalls": S._livelock_state_fn(D.CHECK_MS, D.MIN_PROGRESS_M, D.CONFIRM_MS, D.GAP_MS),
        },
        "edge": {"deadlocks": _deadlock_state_fn(20_000, 10_000)},
    }

    def fn(key, batches, state):
        kind, *own_key = key
        shared = json.loads(state.get[0]) if state.exists else {}
        batches, found, kept = list(batches), [], {}
        for name, detect in detectors[kind].items():
            part = StatePart(shared, name, state)
            rows = [pdf[pdf["d"].notna()] for pdf in batches] if name == "stalls" else batches
            if any(map(len, rows)) or not state.hasTimedOut or part.hasTimedOut:
                found += detect(tuple(own_key), rows, part)
            if part.saved is not None:
                kept[name] = (part.saved, part.due)
        if kept:
            state.update((json.dumps(kept),))
            due = [due for _, due in kept.values() if due is not None]
            if due:
                state.setTimeoutTimestamp(max(min(due), state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        for alerts in found:
            for column in ("window_start", "window_end"):
                if column in alerts and not isinstance(alerts[column].iloc[0], int) and hasattr(alerts[column].iloc[0], "timestamp"):
                    alerts[column] = [round(1000 * t.timestamp()) for t in alerts[column]]
            yield alerts.assign(**{c: None for c in ALERT_NAMES if c not in alerts})[ALERT_NAMES]

    return fn


def detector_events(ticks: DataFrame, nodes: DataFrame, edges: DataFrame, dist: DataFrame) -> DataFrame:
    """Each tick once for its robot and, when it is blocked, once for its road edge."""
    channels = [r.channel for r in DEFAULT_RULES]
    # the map lookup drops what it isn't told to keep
    marked = ticks.select(
        "*", F.xxhash64(*TICK_COLUMNS).alias("row_hash"), F.col("goal_node").alias("goal"), F.col("current_edge").alias("edge")
    )
    keep = ["run_id", "robot_id", "ts", "_et", *channels, "task_state", "row_hash", "goal", "edge"]
    rows = G.distance_to_goal(marked, nodes, edges, dist, keep=keep)
    blocked = (F.col("task_state") == "blocked") & F.col("edge").isNotNull()
    for_whom = F.array_compact(
        F.array(
            F.struct(F.lit("robot").alias("kind"), F.col("robot_id").alias("id")),
            F.when(blocked, F.struct(F.lit("edge").alias("kind"), F.col("edge").alias("id"))),
        )
    )
    return rows.select("*", F.explode(for_whom).alias("whom")).select(
        "whom.kind", "run_id", "whom.id", "ts", "_et", "robot_id", *channels, "task_state", "row_hash",
        F.col("dist_to_goal").alias("d"), F.col("goal").alias("goal_node"),
    )


def to_timestamps(alerts: DataFrame) -> DataFrame:
    return alerts.withColumns({c: F.timestamp_millis(c) for c in ("window_start", "window_end")})


def live_detection(
    spark: SparkSession,
    tables_dir: str,
    out_path: str | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
    delay_s: int = 30,
) -> DataFrame:
    """Alerts of all four kinds from the stream of broker records, in the archive's layout.

    Under ``out_path`` go ``alerts`` (partitioned by type), ``fleet_state`` (every tick without
    commanded speeds, with a health flag) and ``quarantine`` (records that are no ticks, with their
    offsets). Ticks more than ``delay_s`` behind the newest one of earlier micro-batches are left
    out of warnings, livelocks and deadlocks, never out of health alerts.

    Returns the stored alerts and those still held in state, which count as raised now that the
    input has ended; a later call with the same paths goes on from the checkpoint.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    t = Tables(spark, tables_dir)
    out_path = out_path or scratch_dir(spark, "live")
    checkpoint = checkpoint or scratch_dir(spark, "live-checkpoint")
    ensure_checkpoint_dir(spark)
    nodes, edges = t.road_nodes, t.road_edges
    dist = G.shortest_distances(nodes, edges, targets=nodes.select("id")).checkpoint()

    records = MS.decoded_ticks(S.tick_stream(spark, t.path("topic_records"), files_per_trigger))
    ticks = records.where("ok").select(*TICK_COLUMNS, F.timestamp_millis("ts").alias("_et"))
    ticks = ticks.withWatermark("_et", f"{1000 * delay_s + 1} milliseconds")  # a tick exactly at the limit is on time
    detect = _state_fn()
    alerts = detector_events(ticks, nodes, edges, dist).groupBy("kind", "run_id", "id").applyInPandasWithState(
        detect, outputStructType=ALERT_OUT, stateStructType="state string", outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    alerts, rows = alerts.select(F.struct("*").alias("alert")), records.select(F.struct("*").alias("row"))
    both = rows.unionByName(alerts, allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # state may be asked only once a batch
        try:
            decoded = batch.where("row is not null").select("row.*")
            good = decoded.where("ok")
            health = HE.health_alerts(good).withColumn("if_anomaly", F.lit(0))
            stateful = to_timestamps(batch.where("alert is not null").select("alert.*"))
            found = unify_anomalies(health, stateful)
            found.write.mode("overwrite").partitionBy("type").parquet(f"{out_path}/alerts/batch={batch_id}")
            feed = good.select(*HE.FEED_COLUMNS, any_breach().alias("health_anomaly"))
            feed.write.mode("overwrite").parquet(f"{out_path}/fleet_state/batch={batch_id}")
            bad = decoded.where("not ok").select("record.*")
            bad.write.mode("overwrite").parquet(f"{out_path}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    S.take_arrived(spark, both.writeStream.foreachBatch(handle), checkpoint)

    def finish(batches):
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                yield from detect((r.kind, r.run_id, r.id), [], S.SavedState(r.saved))

    held = spark.read.format("statestore").load(checkpoint).select("key.*", F.col("value.groupState.state").alias("saved"))
    pending = unify_anomalies(to_timestamps(held.where("saved is not null").mapInPandas(finish, ALERT_OUT)))
    like = spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in ANOMALY_COLUMNS))
    return read_sink(spark, f"{out_path}/alerts", like).select(*like.columns).unionByName(pending)
