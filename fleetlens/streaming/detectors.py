"""Continuous detectors over the tick table read as a stream (file order as arrival).

Each job reads the ticks with Structured Streaming, sets an event-time watermark that every
tick advances (the watermark comes before any filter, and filters that would touch it are
not pushed below it), writes its results to a Parquet sink with a checkpoint, and runs
with ``availableNow`` so a call processes what has arrived and stops; a later call with the
same checkpoint resumes where the last one ended.

Results still held in state when the input ends count as emitted. After the stream stops they
are completed from what it saved: per-robot jobs run their own state function over the state
store, deadlocks read the ticks of the windows that the watermark has not closed. The sink and
the checkpoint stay as they are, so a later call goes on from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlens.operators import detect as D
from fleetlens.sources.tables import Tables, read_sink, scratch_dir


#: Bytes of files in a micro-batch, at least one file. A batch has fixed costs, so a table in many
#: small files must not take a batch for each; what a batch holds in state must fit into memory.
BATCH_BYTES = 64 << 20


def tick_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The Parquet table at ``path`` as a stream, ``files_per_trigger`` files or else about
    ``batch_bytes`` per batch. A table stored as one file is streamed from its folder, filtered to
    that file's name."""
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", batch_bytes)
    reader = spark.readStream.schema(schema).option(*limit)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())


def _event_time(df: DataFrame, delay_s: int) -> DataFrame:
    return df.withColumn("_et", F.timestamp_millis(F.col("ts"))).withWatermark("_et", f"{delay_s} seconds")


def take_arrived(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Run the stream of ``writer`` over what has arrived since ``checkpoint``, and wait for its end.

    A session's shuffle partitions suit whole tables, but a micro-batch stays small however long the
    table is, and every partition costs a commit of its state in every batch. So the stream gets
    at most two partitions a core. It copies the setting when it starts; one with a checkpoint
    keeps the number that it began with.
    """
    name = "spark.sql.shuffle.partitions"
    for_tables = spark.conf.get(name)
    spark.conf.set(name, min(int(for_tables), 2 * spark.sparkContext.defaultParallelism))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(name, for_tables)
    query.awaitTermination()


def _run(query_df: DataFrame, out_path: str, checkpoint: str, mode: str = "append"):
    writer = query_df.writeStream.format("parquet").option("path", out_path).outputMode(mode)
    take_arrived(query_df.sparkSession, writer, checkpoint)


def watermark_ms(spark: SparkSession, checkpoint: str) -> int:
    """The watermark of the last micro-batch that the checkpoint records."""
    marks = spark.read.text(f"{checkpoint}/offsets").select(
        F.get_json_object("value", "$.batchWatermarkMs").cast("long").alias("ms")
    )
    return marks.agg(F.max("ms")).first()[0] or 0


class SavedState:
    """A robot's saved state as its state function sees it once the input has ended: the
    watermark has passed every row, and nothing is stored any more."""

    exists, hasTimedOut = True, False

    def __init__(self, saved: str):
        self.get = (saved,)

    def getCurrentWatermarkMs(self) -> int:
        return 1 << 62

    def update(self, _) -> None:
        pass

    def setTimeoutTimestamp(self, _) -> None:
        pass

    def remove(self) -> None:
        pass


def _with_pending(spark: SparkSession, out_path: str, checkpoint: str, fn, schema: str) -> DataFrame:
    """The sink's rows and those that ``fn`` still makes of the rows buffered in state."""

    def finish(batches):
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                yield from fn((r.run_id, r.robot_id), [], SavedState(r.saved))

    held = spark.read.format("statestore").load(checkpoint).select(
        "key.run_id", "key.robot_id", F.col("value.groupState.state").alias("saved")
    )
    pending = held.where("saved is not null").mapInPandas(finish, schema)
    return spark.read.schema(schema).parquet(out_path).unionByName(pending)


def stream_deadlocks(
    spark: SparkSession,
    tables_dir: str,
    out_path: str | None = None,
    checkpoint: str | None = None,
    window_s: int = 20,
    slide_s: int = 10,
    delay_s: int = 20,
) -> DataFrame:
    """Deadlocked edges from the tick stream, each window appended once when the watermark
    (greatest ts seen minus ``delay_s``) passes its end."""
    path = Tables(spark, tables_dir).path("telemetry")
    out_path = out_path or scratch_dir(spark, "deadlock-alerts")
    checkpoint = checkpoint or scratch_dir(spark, "deadlock-checkpoint")
    ticks = _event_time(tick_stream(spark, path), delay_s)
    blocked = (F.col("task_state") == "blocked") & F.col("current_edge").isNotNull()
    # a condition on the event time stays above the watermark, which every row must advance
    ticks = ticks.filter(F.when(blocked, F.col("_et")) == F.col("_et"))
    groups = ticks.groupBy(F.window("_et", f"{window_s} seconds", f"{slide_s} seconds").alias("w"), "run_id", "current_edge").agg(
        F.array_sort(F.collect_set("robot_id")).alias("robots")
    )
    alerts = D.finish_deadlocks(groups)
    _run(alerts, out_path, checkpoint)
    closed = watermark_ms(spark, checkpoint)
    tail = spark.read.parquet(path).filter(F.col("ts") >= closed - 1000 * window_s)
    pending = D.detect_deadlocks(tail, window_s, slide_s).filter(F.col("window_end") > F.timestamp_millis(F.lit(closed)))
    return read_sink(spark, out_path, alerts).unionByName(pending)


ARRIVAL_CHUNK_ROWS = 100_000


def on_time(rows: DataFrame, arrival: Column, seen_ms: int | None, delay_ms: int) -> DataFrame:
    """Rows at most ``delay_ms`` behind the greatest ts that arrived before them.

    ``arrival`` is a struct (file time, file path, row number). The running maximum is taken
    within chunks of a file; one row per chunk carries it on to the next.
    """
    rows = rows.withColumn("_a", arrival)
    chunk = F.struct("_a.file_time", "_a.file_path", F.floor(F.col("_a.row") / ARRIVAL_CHUNK_ROWS).alias("n"))
    rows = rows.withColumn("_chunk", chunk)
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("_chunk").agg(F.max("ts").alias("_top")).select(
        "_chunk", F.greatest(F.max("_top").over(earlier), F.lit(seen_ms).cast("long")).alias("_carried")
    )
    within = Window.partitionBy("_chunk").orderBy("_a.row").rowsBetween(Window.unboundedPreceding, 0)
    newest = F.greatest(F.col("_carried"), F.max("ts").over(within))
    marked = rows.join(carried, "_chunk").withColumn("_newest", newest)
    return marked.filter(F.col("ts").isNull() | (F.col("ts") >= F.col("_newest") - delay_ms)).drop(
        "_a", "_chunk", "_carried", "_newest"
    )


def drop_late_ticks(
    spark: SparkSession,
    tables_dir: str,
    out_path: str | None = None,
    checkpoint: str | None = None,
    delay_s: int = 30,
) -> DataFrame:
    """Ticks of the stream minus those more than ``delay_s`` behind the greatest event time
    that arrived before them, in file and row order; every other tick, repeats and ticks
    without a time included, is kept.

    Each micro-batch is written under its batch id with overwrite, together with its own
    greatest ts, so a batch replayed after a failure rewrites the same files.
    """
    path = Tables(spark, tables_dir).path("telemetry")
    out_path = out_path or scratch_dir(spark, "on-time-ticks")
    checkpoint = checkpoint or scratch_dir(spark, "on-time-checkpoint")
    rows_dir, marks_dir = f"{out_path}/rows", f"{out_path}/marks"
    like = spark.read.parquet(path)
    marks_like = spark.createDataFrame([], "max_ts long, batch long")
    arrival = F.struct(
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        marks = read_sink(batch.sparkSession, marks_dir, marks_like)
        seen = marks.filter(F.col("batch") < batch_id).agg(F.max("max_ts")).first()[0]
        kept = on_time(batch, F.col("_arrival"), seen, 1000 * delay_s).drop("_arrival")
        kept.write.mode("overwrite").parquet(f"{rows_dir}/batch={batch_id}")
        batch.agg(F.max("ts").alias("max_ts")).write.mode("overwrite").parquet(f"{marks_dir}/batch={batch_id}")

    # nothing is held in state, so a batch may be larger
    ticks = tick_stream(spark, path, batch_bytes=4 * BATCH_BYTES).select("*", arrival.alias("_arrival"))
    take_arrived(spark, ticks.writeStream.foreachBatch(handle), checkpoint)
    return read_sink(spark, rows_dir, like).select(*like.columns)


_WARN_OUT = (
    "type string, ts long, robot_id string, run_id string, channel string, current_value double, "
    "critical_threshold double, n_crossings int, lead_time_s double"
)


def _warning_state_fn(rules, min_crossings: int, window_ms: int, gap_ms: int):
    """Per robot key: buffer rows until the watermark passes them, then take instants in ts
    order, keeping crossing counts of the last ``window_ms`` and a latch per channel. Of rows
    without a crossing only the time is kept."""
    import json
    from collections import defaultdict, deque

    import pandas as pd

    names = [r.channel for r in rules]

    def crosses(r, v):
        return v is not None and v == v and (v > r.soft if r.upper else v < r.soft)

    def fn(key, batches, state):
        run_id, robot_id = key
        st = json.loads(state.get[0]) if state.exists else {"buf": [], "recent": [], "last": None, "latched": [False] * len(rules)}
        quiet = st.setdefault("quiet", [])
        wm = state.getCurrentWatermarkMs()
        if state.hasTimedOut and not st["buf"] and not quiet:
            state.remove()
            return
        for pdf in batches:
            # behind what was already taken in order: late
            pdf = pdf[pdf["ts"] > (wm if st["last"] is None else max(wm, st["last"]))].astype({"ts": "int64"})
            crossing = pd.Series(False, index=pdf.index)
            for r in rules:
                v = pdf[r.channel].astype(float)
                crossing |= v > r.soft if r.upper else v < r.soft
            quiet += pdf.loc[~crossing, "ts"].drop_duplicates().tolist()
            kept = pdf[crossing]
            st["buf"] += map(list, zip(*(kept[c].tolist() for c in ("ts", "row_hash", *names))))
        ready = defaultdict(dict)
        for b in st["buf"]:
            if b[0] <= wm:
                ready[b[0]][b[1]] = b
        instants = sorted({*ready, *(ts for ts in quiet if ts <= wm)})
        st["buf"] = [b for b in st["buf"] if b[0] > wm]
        st["quiet"] = [ts for ts in quiet if ts > wm]
        recent, latched, last, out = deque(st["recent"]), st["latched"], st["last"], []
        total = [sum(x[1 + k] for x in recent) for k in range(len(rules))]
        for ts in instants:
            if last is None or ts - last > gap_ms:
                latched = [False] * len(rules)
            last = ts
            while recent and recent[0][0] < ts - window_ms:
                total = [n - gone for n, gone in zip(total, recent.popleft()[1:])]
            rows = ready[ts].values() if ts in ready else ()
            if not rows and not any(total):
                latched = [False] * len(rules)
                continue
            past = [[b[2 + k] for b in rows if crosses(r, b[2 + k])] for k, r in enumerate(rules)]
            if any(past):
                recent.append([ts, *map(len, past)])
                total = [n + len(vals) for n, vals in zip(total, past)]
            for k, r in enumerate(rules):
                if total[k] == 0:
                    latched[k] = False
                if total[k] >= min_crossings and not latched[k]:
                    latched[k] = True
                    best = (max if r.upper else min)(past[k], default=None)
                    out.append(("early_warning", ts, robot_id, run_id, r.channel, best, r.hard, total[k], 60.0))
        st |= {"recent": list(recent), "latched": latched, "last": last}
        state.update((json.dumps(st),))
        waiting = [*(b[0] for b in st["buf"]), *st["quiet"]]
        if waiting:
            state.setTimeoutTimestamp(max(min(waiting), wm + 1))
        elif last is not None:
            state.setTimeoutTimestamp(max(last + gap_ms, wm + 1))
        if out:
            yield pd.DataFrame(out, columns=["type", "ts", "robot_id", "run_id", "channel", "current_value",
                                             "critical_threshold", "n_crossings", "lead_time_s"])

    return fn


def stream_early_warnings(
    spark: SparkSession,
    tables_dir: str,
    out_path: str | None = None,
    checkpoint: str | None = None,
    delay_s: int = 30,
    min_crossings: int = 3,
    window_ms: int = 60_000,
) -> DataFrame:
    """Early warnings from the tick stream: rows are taken per robot in ts order once the
    watermark (greatest ts of earlier batches minus ``delay_s``) passes them; state keeps
    the buffered rows, the crossings of the last minute and one latch per channel, and ends
    90 s after a robot's last row."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    from fleetlens.functions.columns import TELEMETRY_COLUMNS
    from fleetlens.functions.rules import DEFAULT_RULES

    path = Tables(spark, tables_dir).path("telemetry")
    out_path = out_path or scratch_dir(spark, "warning-alerts")
    checkpoint = checkpoint or scratch_dir(spark, "warning-checkpoint")
    rules = DEFAULT_RULES
    ticks = _event_time(tick_stream(spark, path), delay_s)
    # a hash of the whole row, so exact repeats at one instant count once
    rows = ticks.select(
        "run_id", "robot_id", "ts", "_et", *[r.channel for r in rules],
        F.xxhash64(*TELEMETRY_COLUMNS).alias("row_hash"),
    )
    fn = _warning_state_fn(rules, min_crossings, window_ms, D.GAP_MS)
    alerts = rows.groupBy("run_id", "robot_id").applyInPandasWithState(
        fn,
        outputStructType=_WARN_OUT,
        stateStructType="state string",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    _run(alerts, out_path, checkpoint)
    return _with_pending(spark, out_path, checkpoint, fn, _WARN_OUT)


_CMD_OUT = "run_id string, robot_id string, ts long, command string, target_node string"


def _latch_state_fn():
    """Per robot key: buffer events until the watermark passes them, then take them in
    (ts, alerts before releases, freeze before repair) order; an alert issues a command
    when the robot is not latched and latches it, a release unlatches it."""
    import json

    import pandas as pd

    from fleetlens.operators.remediation import REPAIR_NODE

    rank = {"freeze": 0, "go_to_repair": 1, "release": 2}

    def fn(key, batches, state):
        run_id, robot_id = key
        st = json.loads(state.get[0]) if state.exists else {"buf": [], "latched": False, "last": None}
        wm = state.getCurrentWatermarkMs()
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                if row.ts <= wm or (st["last"] is not None and row.ts < st["last"]):
                    continue  # late
                st["buf"].append([int(row.ts), rank[row.event], row.event])
        ready = sorted(b for b in st["buf"] if b[0] <= wm)
        st["buf"] = [b for b in st["buf"] if b[0] > wm]
        out = []
        for ts, _, event in ready:
            if event == "release":
                st["latched"] = False
            elif not st["latched"]:
                st["latched"] = True
                out.append((run_id, robot_id, ts, event, REPAIR_NODE if event == "go_to_repair" else None))
            st["last"] = ts
        state.update((json.dumps(st),))
        if st["buf"]:
            state.setTimeoutTimestamp(max(min(b[0] for b in st["buf"]), wm + 1))
        if out:
            yield pd.DataFrame(out, columns=["run_id", "robot_id", "ts", "command", "target_node"])

    return fn


def stream_remediation(
    spark: SparkSession,
    tables_dir: str,
    out_path: str | None = None,
    checkpoint: str | None = None,
    delay_s: int = 30,
) -> DataFrame:
    """Remediation commands from the alert and operator-action streams, merged per robot
    key in ts order once the watermark passes them, with one latch per robot in state."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    from fleetlens.operators import remediation as RE
    from fleetlens.operators.fleet import is_physical

    t = Tables(spark, tables_dir)
    out_path = out_path or scratch_dir(spark, "remediation-commands")
    checkpoint = checkpoint or scratch_dir(spark, "remediation-checkpoint")
    keys = ["run_id", "robot_id", "ts"]
    alerts = tick_stream(spark, t.path("anomalies")).select(*keys, RE.command_of_alert().alias("event"))
    releases = tick_stream(spark, t.path("operator_actions")).select(
        *keys, F.when(F.col("action").isin(*RE.RELEASING_ACTIONS), "release").alias("event")
    )
    events = _event_time(alerts.unionByName(releases), delay_s)
    # a condition on the event time stays above the watermark, which every row must advance
    relevant = F.col("event").isNotNull() & is_physical(F.col("robot_id"))
    events = events.filter(F.when(relevant, F.col("_et")) == F.col("_et"))
    fn = _latch_state_fn()
    cmds = events.groupBy("run_id", "robot_id").applyInPandasWithState(
        fn, outputStructType=_CMD_OUT, stateStructType="state string",
        outputMode="append", timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    _run(cmds, out_path, checkpoint)
    return _with_pending(spark, out_path, checkpoint, fn, _CMD_OUT)


_LIVELOCK_OUT = (
    "type string, run_id string, robot_id string, window_start timestamp, window_end timestamp, "
    "stall_duration_s double, min_dist double, max_dist double, n_msgs long"
)


def _livelock_state_fn(check_ms: int, min_progress: float, confirm_ms: int, gap_ms: int):
    """Per robot key: buffer rows until the watermark passes them; then, instant by instant
    (smallest distance per instant), keep the anchor, the previous instant and the open
    stall (start, min, max, count, emitted)."""
    import json

    import pandas as pd

    def fn(key, batches, state):
        run_id, robot_id = key
        st = json.loads(state.get[0]) if state.exists else {"buf": [], "anchor": None, "prev": None, "stall": None}
        wm = state.getCurrentWatermarkMs()
        if state.hasTimedOut and not st["buf"]:
            state.remove()
            return
        for pdf in batches:
            pdf = pdf[pdf["ts"] > (wm if st["prev"] is None else max(wm, st["prev"]))]  # others are late
            st["buf"] += map(list, zip(*(pdf[c].tolist() for c in ("ts", "d", "task_state", "goal_node"))))
        ready = [b for b in st["buf"] if b[0] <= wm]
        st["buf"] = [b for b in st["buf"] if b[0] > wm]
        per_ts = {}
        for b in ready:
            k = (b[1], "" if b[2] is None else b[2], "" if b[3] is None else b[3])
            cur = per_ts.get(b[0])
            if cur is None or k < cur[0]:
                per_ts[b[0]] = (k, b)
        out = []
        for ts in sorted(per_ts):
            _, (ts, d, task_state, goal) = per_ts[ts]
            a = st["anchor"]
            if st["prev"] is None or ts - st["prev"] > gap_ms:
                st["anchor"], st["stall"] = [ts, d, goal], None
            elif goal != a[2]:
                st["anchor"] = [ts, d, goal]
            elif ts - a[0] >= check_ms:
                stalled = task_state == "moving" and (a[1] - d < min_progress)
                if stalled:
                    s = st["stall"]
                    if s is None:
                        s = st["stall"] = {"start": a[0], "min": d, "max": d, "n": 1, "done": False}
                    else:
                        s["min"], s["max"], s["n"] = min(s["min"], d), max(s["max"], d), s["n"] + 1
                    if not s["done"] and ts - s["start"] >= confirm_ms:
                        s["done"] = True
                        out.append(("livelock", run_id, robot_id, pd.Timestamp(s["start"], unit="ms"), pd.Timestamp(ts, unit="ms"),
                                    (ts - s["start"]) / 1000.0, s["min"], s["max"], s["n"]))
                else:
                    st["stall"] = None
                st["anchor"] = [ts, d, goal]
            st["prev"] = ts
        state.update((json.dumps(st),))
        if st["buf"]:
            state.setTimeoutTimestamp(max(min(b[0] for b in st["buf"]), wm + 1))
        elif st["prev"] is not None:
            state.setTimeoutTimestamp(max(st["prev"] + gap_ms, wm + 1))
        if out:
            yield pd.DataFrame(out, columns=["type", "run_id", "robot_id", "window_start", "window_end",
                                             "stall_duration_s", "min_dist", "max_dist", "n_msgs"])

    return fn


def stream_livelocks(
    spark: SparkSession,
    tables_dir: str,
    out_path: str | None = None,
    checkpoint: str | None = None,
    delay_s: int = 30,
) -> DataFrame:
    """Livelocks from the tick stream: each tick's distance to its goal comes from joins
    with the static map tables; per robot, state keeps the anchor and the open stall's
    min, max and count across micro-batches and ends 90 s after the robot's last row."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    from fleetlens.operators import graph as G
    from fleetlens.sources.tables import ensure_checkpoint_dir

    t = Tables(spark, tables_dir)
    out_path = out_path or scratch_dir(spark, "livelock-alerts")
    checkpoint = checkpoint or scratch_dir(spark, "livelock-checkpoint")
    ensure_checkpoint_dir(spark)
    nodes, edges = t.road_nodes, t.road_edges
    # distances to every goal node of the map, computed once and reused by each micro-batch
    dist = G.shortest_distances(nodes, edges, targets=nodes.select("id")).checkpoint()
    ticks = _event_time(tick_stream(spark, t.path("telemetry")), delay_s)
    d = G.distance_to_goal(ticks, nodes, edges, dist, keep=["ts", "robot_id", "run_id", "task_state", "goal_node", "_et"])
    rows = d.filter(F.when(F.col("dist_to_goal").isNotNull(), F.col("_et")) == F.col("_et")).select(
        "run_id", "robot_id", "ts", "_et", F.col("dist_to_goal").alias("d"), "task_state", "goal_node"
    )
    fn = _livelock_state_fn(D.CHECK_MS, D.MIN_PROGRESS_M, D.CONFIRM_MS, D.GAP_MS)
    alerts = rows.groupBy("run_id", "robot_id").applyInPandasWithState(
        fn, outputStructType=_LIVELOCK_OUT, stateStructType="state string",
        outputMode="append", timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    _run(alerts, out_path, checkpoint)
    return _with_pending(spark, out_path, checkpoint, fn, _LIVELOCK_OUT)
