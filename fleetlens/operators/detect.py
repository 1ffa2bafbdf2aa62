"""Batch detectors: deadlocks, early warnings and livelocks over archived ticks.

None of them partitions by robot alone, since one robot may hold a large share of all
ticks. Early warnings and livelocks split each robot into hour chunks that also see the
last ticks of the chunk before (``with_halo``). What goes on across chunks is carried
through one short row for each chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import ROBOT_KEY, TELEMETRY_COLUMNS, clean, ms_to_timestamp
from fleetlens.functions.rules import DEFAULT_RULES
from fleetlens.functions.scans import DEFAULT_CHUNK_MS, with_halo

GAP_MS = 90_000  # a robot silent for longer starts afresh
DEADLOCK_COLUMNS = ("type", "window_start", "window_end", "run_id", "current_edge", "robots")
WARNING_COLUMNS = (
    "type", "ts", "robot_id", "run_id", "channel", "current_value", "critical_threshold", "n_crossings", "lead_time_s",
)
LIVELOCK_COLUMNS = (
    "type", "run_id", "robot_id", "window_start", "window_end", "stall_duration_s", "min_dist", "max_dist", "n_msgs",
)


# ---------------------------------------------------------------- deadlocks

def deadlock_groups(ticks: DataFrame, window_s: int = 20, slide_s: int = 10, blocked_only: bool = True) -> DataFrame:
    """Distinct blocked robots per sliding window, run and edge.

    With ``blocked_only`` the other rows are filtered out first (batch); without it every
    row passes through and only the aggregate looks at the state, so in a stream every
    tick moves the watermark.
    """
    blocked = (F.col("task_state") == "blocked") & F.col("current_edge").isNotNull()
    rows = ticks.filter(blocked) if blocked_only else ticks
    w = F.window(ms_to_timestamp("ts"), f"{window_s} seconds", f"{slide_s} seconds")
    return rows.groupBy(w.alias("w"), "run_id", "current_edge").agg(
        F.array_sort(F.collect_set(F.when(blocked, F.col("robot_id")))).alias("robots")
    )


def finish_deadlocks(groups: DataFrame, min_robots: int = 2) -> DataFrame:
    return groups.filter(F.col("current_edge").isNotNull() & (F.size("robots") >= min_robots)).select(
        F.lit("deadlock").alias("type"),
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "run_id", "current_edge", "robots",
    )


def detect_deadlocks(telemetry: DataFrame, window_s: int = 20, slide_s: int = 10, min_robots: int = 2) -> DataFrame:
    """Edges where at least ``min_robots`` distinct robots of one run are blocked within a
    sliding window. Each window is one group, so a long incident gives one row per window."""
    return finish_deadlocks(deadlock_groups(telemetry, window_s, slide_s), min_robots)


# ---------------------------------------------------------------- early warnings

def crossings_per_instant(telemetry: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Per robot key and instant: crossing counts and the value furthest past each soft
    limit, exact repeats counted once.

    Repeats are told by a hash of the whole tick, so only the channels are shuffled, and once: all
    ticks of an instant are brought together before repeats are dropped.
    """
    nulls = F.array(*[F.col(c).isNull() for c in TELEMETRY_COLUMNS])  # a hash alone passes over nulls
    rows = telemetry.filter(F.col("ts").isNotNull()).select(
        *ROBOT_KEY, "ts", *[r.channel for r in rules], F.xxhash64(*TELEMETRY_COLUMNS, nulls).alias("_tick")
    )
    rows = rows.repartition(*ROBOT_KEY, "ts").dropDuplicates([*ROBOT_KEY, "ts", "_tick"])
    aggs = []
    for r in rules:
        v = clean(r.channel)
        cross = F.coalesce((v > r.soft) if r.upper else (v < r.soft), F.lit(False))
        aggs.append(F.count_if(cross).cast("int").alias(f"_cnt_{r.channel}"))
        best = F.max(F.when(cross, v)) if r.upper else F.min(F.when(cross, v))
        aggs.append(best.alias(f"_best_{r.channel}"))
    return rows.groupBy(*ROBOT_KEY, "ts").agg(*aggs)


def warning_counts(
    telemetry: DataFrame, rules=DEFAULT_RULES, min_crossings: int = 3, window_ms: int = 60_000, gap_ms: int = GAP_MS,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Long form (key, ts, channel, n, best, reset): n crossings in [ts - window, ts] and
    whether the instant unlatches its channel (n = 0, or a gap before it).

    Only instants that can begin or end a warning are listed. Of neighbours that all unlatch the
    channel, or all have ``min_crossings``, the first is enough, in each chunk anew.
    """
    inst = with_halo(crossings_per_instant(telemetry, rules), "ts", chunk_ms, max(window_ms, gap_ms))
    part = Window.partitionBy(*ROBOT_KEY, "_chunk").orderBy("ts")
    # counts that only grow take a step a row, a sliding count would add up its whole window at every row
    upto = part.rangeBetween(Window.unboundedPreceding, 0)
    left_behind = part.rangeBetween(Window.unboundedPreceding, -window_ms - 1)
    inst = inst.withColumn("_prev", F.lag("ts").over(part))
    gap = F.col("_prev").isNull() | (F.col("ts") - F.col("_prev") > gap_ms)
    for r in rules:
        count = F.sum(f"_cnt_{r.channel}")
        inst = inst.withColumn(f"_n_{r.channel}", count.over(upto) - F.coalesce(count.over(left_behind), F.lit(0)))
    inst = inst.withColumn("_gap", gap)
    for r in rules:
        n = F.col(f"_n_{r.channel}")
        kind = F.when(n >= min_crossings, F.lit(2)).when(F.col("_gap") | (n == 0), F.lit(1)).otherwise(F.lit(0))
        inst = inst.withColumn(f"_kind_{r.channel}", kind)
    # counts of the leading ticks of another chunk are incomplete
    before = {r.channel: F.lag(F.when(F.col("_own"), F.col(f"_kind_{r.channel}")), 1).over(part) for r in rules}
    inst = inst.withColumns({f"_before_{c}": kind for c, kind in before.items()}).filter("_own")
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.channel).alias("channel"),
                    F.col(f"_n_{r.channel}").cast("int").alias("n"),
                    F.col(f"_best_{r.channel}").alias("best"),
                    F.lit(r.hard).alias("critical_threshold"),
                    F.col(f"_kind_{r.channel}").alias("_kind"),
                    F.col(f"_before_{r.channel}").alias("_before"),
                )
                for r in rules
            ]
        )
    )
    long = inst.select(*ROBOT_KEY, "ts", "_gap", stacked.alias("_c")).select(*ROBOT_KEY, "ts", "_gap", "_c.*")
    changed = F.col("_before").isNull() | (F.col("_kind") != F.col("_before")) | F.col("_gap")
    long = long.filter((F.col("_kind") > 0) & changed).drop("_kind", "_before")
    return long.withColumn("reset", F.col("_gap") | (F.col("n") == 0)).drop("_gap")


def detect_early_warnings(
    telemetry: DataFrame, rules=DEFAULT_RULES, min_crossings: int = 3, window_ms: int = 60_000,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Warn once per latch episode when a channel crossed its soft limit ``min_crossings``
    times within the trailing ``window_ms``.

    An episode starts at every instant that unlatches the channel; the warning is its first
    instant with n >= ``min_crossings``. Episodes are numbered by a running count, for which a
    robot has only a few rows for each chunk and episode.
    """
    long = warning_counts(telemetry, rules, min_crossings, window_ms, GAP_MS, chunk_ms)
    keys = [*ROBOT_KEY, "channel"]
    numbered = long.withColumn("episode", F.count_if("reset").over(Window.partitionBy(*keys).orderBy("ts")))
    firsts = (
        numbered.filter(F.col("n") >= min_crossings)
        .groupBy(*keys, "episode")
        .agg(F.min_by(F.struct("ts", "n", "best", "critical_threshold"), F.col("ts")).alias("_w"))
    )
    return firsts.select(
        F.lit("early_warning").alias("type"),
        F.col("_w.ts").alias("ts"), "robot_id", "run_id", "channel",
        F.col("_w.best").alias("current_value"), F.col("_w.critical_threshold").alias("critical_threshold"),
        F.col("_w.n").alias("n_crossings"), F.lit(60.0).alias("lead_time_s"),
    )


# ---------------------------------------------------------------- livelocks

CHECK_MS = 10_000
MIN_PROGRESS_M = 0.5
CONFIRM_MS = 60_000

_CHUNK = ["_run", "robot_id", "_chunk"]


def _ranks(column: pa.ChunkedArray) -> np.ndarray:
    """Each value's place among the column's sorted distinct values; -1 for null."""
    codes = column.combine_chunks().dictionary_encode()
    places = np.argsort(pc.sort_indices(codes.dictionary).to_numpy())
    at = pc.fill_null(codes.indices, -1).to_numpy(zero_copy_only=False)
    return np.append(places, -1)[at]


class AnchorChain:
    """One robot's ticks of one time chunk, led by the last ``GAP_MS + CHECK_MS`` before it.

    A tick that becomes the anchor has a fixed follower: the first tick ``CHECK_MS`` later, or
    an earlier one where the chain starts anew (a goal change, a gap). So what happened before
    the chunk matters only through the last anchor before it, and that one is among the leading
    ticks unless the chunk starts anew anyway.
    """

    def __init__(self, ticks: pa.Table):
        ts, d, own = (ticks[c].to_numpy() for c in ("ts", "d", "_own"))
        goal = _ranks(ticks["goal_node"])
        order = np.lexsort((goal, _ranks(ticks["task_state"]), d, ts))
        order = order[np.append(True, np.diff(ts[order]) != 0)]  # the smallest row of each instant counts
        self.ts, self.d, goal = ts[order], d[order], goal[order]
        self.moving = pc.fill_null(pc.equal(ticks["task_state"], "moving"), False).to_numpy()[order]
        self.lead = int(np.count_nonzero(~own[order]))
        self.end = len(order)
        self.gap = np.append(True, np.diff(self.ts) > GAP_MS)
        self.anew = self.gap | np.append(True, np.diff(goal) != 0)
        starts = np.append(np.flatnonzero(self.anew), self.end)
        anew_next = starts[np.searchsorted(starts, np.arange(self.end), side="right")]
        self.follower = np.minimum(np.searchsorted(self.ts, self.ts + CHECK_MS), anew_next)

    def exits(self) -> tuple[np.ndarray, np.ndarray]:
        """Times of the anchors that may lead into the chunk, and of the last anchor each leads to."""
        last = np.where(self.follower == self.end, np.arange(self.end), self.follower)
        while (further := last[last]).tolist() != last.tolist():
            last = further
        # without leading ticks the chain starts at the chunk's first one
        entries = np.flatnonzero(self.follower[: self.lead] >= self.lead) if self.lead else np.array([0])
        return self.ts[entries], self.ts[last[entries]]

    def checkpoints(self, entry_ts: int | None) -> list[tuple[int, float, bool, int]]:
        """(ts, d, stalled, anchor's ts) of the chunk's checkpoints that can matter to a stall.

        Of checkpoints in a row with progress one is enough, and so are a stall's checkpoints up
        to the first ``CONFIRM_MS`` after its start in this chunk, since it may have started earlier.
        """
        lead_ts = self.ts[: self.lead].tolist()
        anchor = lead_ts.index(entry_ts) if entry_ts in lead_ts else None
        at = self.lead if anchor is None else int(self.follower[anchor])
        out: list[tuple[int, float, bool, int]] = []
        stall_start = confirmed = None
        while at < self.end:
            ts, d = int(self.ts[at]), float(self.d[at])
            if anchor is None or self.anew[at]:
                check, stalled = anchor is None or bool(self.gap[at]), False
            else:
                check, stalled = True, bool(self.moving[at]) and self.d[anchor] - d < MIN_PROGRESS_M
            if stalled:
                if stall_start is None:
                    stall_start, confirmed = int(self.ts[anchor]), False
                if not confirmed:
                    out.append((ts, d, True, int(self.ts[anchor])))
                confirmed = ts - stall_start >= CONFIRM_MS
            elif check:
                if not out or out[-1][2]:
                    out.append((ts, d, False, ts))
                stall_start = None
            anchor, at = at, int(self.follower[at])
        return out


def _chunk_exits(ticks: pa.Table) -> pa.Table:
    chain = AnchorChain(ticks)
    key = {c: [ticks[c][0].as_py()] for c in _CHUNK}
    entries, exits = chain.exits() if chain.lead < chain.end else ([], [])
    return pa.table(key | {"entries": pa.array([entries], pa.list_(pa.int64())), "exits": pa.array([exits], pa.list_(pa.int64()))})


def _chunk_entries(chunks: pa.Table) -> pa.Table:
    """The last anchor before each of a robot's chunks: follow the exits from chunk to chunk."""
    chunks = chunks.sort_by("_chunk")
    anchor, found = None, []
    for entries, exits in zip(chunks["entries"].to_pylist(), chunks["exits"].to_pylist()):
        found.append(anchor)
        if entries:
            # an anchor that isn't listed lies before a gap, where all entries lead to the same exit
            anchor = exits[entries.index(anchor) if anchor in entries else 0]
    return chunks.select(_CHUNK).append_column("entry_ts", pa.array(found, pa.int64()))


def _chunk_checkpoints(ticks: pa.Table, entry: pa.Table) -> pa.Table:
    chain = AnchorChain(ticks)
    rows = chain.checkpoints(entry["entry_ts"][0].as_py()) if chain.lead < chain.end else []
    ts, d, stalled, anchor_ts = zip(*rows) if rows else ([], [], [], [])
    return pa.table(
        {
            "run_id": pa.array([ticks["run_id"][0].as_py()] * len(rows), pa.string()),
            "robot_id": pa.array([ticks["robot_id"][0].as_py()] * len(rows), pa.string()),
            "ts": pa.array(ts, pa.int64()), "d": pa.array(d, pa.float64()),
            "stalled": pa.array(stalled, pa.bool_()), "anchor_ts": pa.array(anchor_ts, pa.int64()),
        }
    )


def checkpoints(dist_to_goal: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """The checkpoints that decide on stalls: (run_id, robot_id, ts, d, stalled, anchor_ts).

    Every chunk of a robot is first summed up as a map from the anchor that enters it to the
    one that leaves it. The maps are followed from chunk to chunk, one short row each, and
    then each chunk is walked from its known anchor. So no task holds more ticks of a robot
    than one chunk's, however long the history is.
    """
    rows = dist_to_goal.filter("d is not null and ts is not null").withColumn(
        "_run", F.coalesce(F.concat(F.lit("="), "run_id"), F.lit(""))  # a null run is a run of its own
    )
    ticks = with_halo(rows, "ts", chunk_ms, GAP_MS + CHECK_MS)
    key = "_run string, robot_id string, _chunk long"
    exits = ticks.groupBy(*_CHUNK).applyInArrow(_chunk_exits, f"{key}, entries array<long>, exits array<long>")
    entries = exits.groupBy("_run", "robot_id").applyInArrow(_chunk_entries, f"{key}, entry_ts long")
    return (
        ticks.groupBy(*_CHUNK)
        .cogroup(entries.groupBy(*_CHUNK))
        .applyInArrow(_chunk_checkpoints, "run_id string, robot_id string, ts long, d double, stalled boolean, anchor_ts long")
    )


def stalls_from_checkpoints(checks: DataFrame, confirm_ms: int = CONFIRM_MS) -> DataFrame:
    """Stitch stalled checkpoints into stalls and emit each once it has lasted ``confirm_ms``.

    A stall is a run of consecutive stalled checkpoints of a robot; any other checkpoint or a
    gap ends it, a goal change does not. It starts at the anchor before its first stalled
    checkpoint. A robot has only a few rows here for each chunk and stall.
    """
    in_order = Window.partitionBy(*ROBOT_KEY).orderBy("ts")
    numbered = checks.withColumn("run_no", F.count_if(~F.col("stalled")).over(in_order))
    keys = [*ROBOT_KEY, "run_no"]
    stall = Window.partitionBy(*keys)
    stalled = numbered.filter("stalled").withColumn("start", F.min("anchor_ts").over(stall))
    lasted = F.col("ts") - F.col("start") >= confirm_ms
    upto = stalled.withColumn("end", F.min(F.when(lasted, F.col("ts"))).over(stall)).filter("ts <= end")
    stats = upto.groupBy(*keys, "start", "end").agg(
        F.min("d").alias("min_dist"), F.max("d").alias("max_dist"), F.count(F.lit(1)).alias("n_msgs")
    )
    return stats.select(
        F.lit("livelock").alias("type"), "run_id", "robot_id",
        ms_to_timestamp("start").alias("window_start"), ms_to_timestamp("end").alias("window_end"),
        ((F.col("end") - F.col("start")) / 1000.0).alias("stall_duration_s"),
        "min_dist", "max_dist", F.col("n_msgs").cast("long").alias("n_msgs"),
    )


def detect_livelocks(
    telemetry: DataFrame, nodes: DataFrame, edges: DataFrame, dist: DataFrame | None = None,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Robots reporting 'moving' that get no closer to their goal for a minute or more."""
    from fleetlens.operators.graph import distance_to_goal

    d = distance_to_goal(
        telemetry, nodes, edges, dist, keep=["ts", "robot_id", "run_id", "task_state", "goal_node"]
    ).withColumnRenamed("dist_to_goal", "d")
    return stalls_from_checkpoints(checkpoints(d, chunk_ms))
