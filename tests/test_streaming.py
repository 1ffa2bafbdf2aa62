import os
import time

import pandas as pd
import pyarrow as pa
import pytest

from fleetlens.functions.rules import DEFAULT_RULES
from fleetlens.plans import detection
from fleetlens.streaming import archive
from fleetlens.streaming import detectors as S
from tests.conftest import data_root


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stream_deadlocks_equal_batch_when_nothing_is_late(spark, sf):
    d = os.path.join(data_root(), sf)
    s, b = S.stream_deadlocks(spark, d), detection.detect_deadlocks(spark, d)
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_late_tick_dropped_and_repeats_kept(spark, tmp_path):
    # made-up ticks arriving in two files: the second holds one tick 50 s behind the first
    # file's newest tick (late) and one 10 s behind it (on time), plus a repeated row
    folder = tmp_path / "tables"
    tel = folder / "telemetry.parquet"
    cols = "ts long, robot_id string, run_id string"
    first = spark.createDataFrame([(t * 1000, "R1", "r") for t in range(0, 101, 10)], cols)
    first.coalesce(1).write.parquet(str(tel))
    time.sleep(1.5)
    second = spark.createDataFrame([(50_000, "R1", "r"), (90_000, "R1", "r"), (90_000, "R1", "r")], cols)
    second.coalesce(1).write.mode("append").parquet(str(tel))
    kept = sorted(r.ts for r in S.drop_late_ticks(spark, str(folder)).collect())
    assert kept == sorted([t * 1000 for t in range(0, 101, 10)] + [90_000, 90_000])


def test_stream_warnings_survive_restart_over_several_files(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.01", "telemetry.parquet")
    folder = tmp_path / "tables"
    tel = spark.read.parquet(src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    # first half of the files, then a restart from the same checkpoint with the rest
    bounds = tel.approxQuantile("ts", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *bounds, None]
    pieces = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        p = tel
        if lo is not None:
            p = p.filter(tel.ts > lo)
        if hi is not None:
            p = p.filter(tel.ts <= hi)
        pieces.append(p)
    for p in pieces[:2]:
        p.coalesce(1).write.mode("append").parquet(str(folder / "telemetry.parquet"))
        time.sleep(1.2)
    S.stream_early_warnings(spark, str(folder), out, ck)
    for p in pieces[2:]:
        p.coalesce(1).write.mode("append").parquet(str(folder / "telemetry.parquet"))
        time.sleep(1.2)
    got = S.stream_early_warnings(spark, str(folder), out, ck)
    want = detection.detect_early_warnings(spark, os.path.join(data_root(), "sf0.01"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(out).count() > 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_archive_equals_batch_decoding(spark, sf):
    from fleetlens.sources import messages as MS
    from fleetlens.sources.tables import Tables
    from fleetlens.streaming import archive as A

    d = os.path.join(data_root(), sf)
    got = sorted(map(str, A.archive_topics(spark, d).collect()))
    want = sorted(map(str, MS.decode_ticks(Tables(spark, d).topic_records)[0].dropDuplicates(["partition", "offset"]).collect()))
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fleet_state_stream_equals_snapshot(spark, sf):
    from fleetlens.plans import monitoring
    from fleetlens.streaming import archive as A

    d = os.path.join(data_root(), sf)
    s, b = A.stream_fleet_snapshot(spark, d), monitoring.fleet_snapshot(spark, d)
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_remediation_stream_equals_batch(spark, sf):
    from fleetlens.plans import remediation

    d = os.path.join(data_root(), sf)
    s, b = S.stream_remediation(spark, d), remediation.remediation_commands(spark, d)
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_livelock_stream_equals_batch(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.01")
    out = str(tmp_path / "out")
    s, b = S.stream_livelocks(spark, d, out, str(tmp_path / "ck")), detection.detect_livelocks(spark, d)
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0
    assert spark.read.parquet(out).count() > 0


def test_late_tick_behind_a_newer_one_in_the_same_file(spark, tmp_path):
    # made-up arrival order within one file: 60 s is late once 100 s has been seen, 75 s is not
    folder = tmp_path / "tables"
    ticks = [(t * 1000, "R1", "r") for t in (10, 100, 60, 75, 110)]
    spark.createDataFrame(ticks, "ts long, robot_id string, run_id string").coalesce(1).write.parquet(str(folder / "telemetry.parquet"))
    kept = sorted(r.ts // 1000 for r in S.drop_late_ticks(spark, str(folder)).collect())
    assert kept == [10, 75, 100, 110]


def test_second_call_without_new_data_returns_the_stored_alerts(spark, tmp_path):
    # made-up ticks: R1 and R2 block edge E1 for 15 s, and nothing arrives afterwards
    folder, out, checkpoint = tmp_path / "tables", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    ticks = [(t * 1000, r, "r", "blocked", "E1") for t in range(100, 115) for r in ("R1", "R2")]
    columns = "ts long, robot_id string, run_id string, task_state string, current_edge string"
    spark.createDataFrame(ticks, columns).coalesce(1).write.parquet(str(folder / "telemetry.parquet"))
    for _ in range(2):
        found = S.stream_deadlocks(spark, str(folder), out, checkpoint).collect()
        assert sorted(r.window_start.second + 60 * r.window_start.minute for r in found) == [90, 100, 110]
        assert all(r.robots == ["R1", "R2"] for r in found)


def test_alerts_that_need_no_command_advance_the_watermark(spark, sf0001, tmp_path):
    checkpoint = str(tmp_path / "checkpoint")
    S.stream_remediation(spark, sf0001, str(tmp_path / "out"), checkpoint)
    newest = max(
        spark.read.parquet(f"{sf0001}/{name}.parquet").selectExpr("max(ts)").first()[0] for name in ("anomalies", "operator_actions")
    )
    assert S.watermark_ms(spark, checkpoint) == newest - 30_000


def test_small_files_share_a_micro_batch(spark, tmp_path):
    # made-up ticks in twelve files
    columns = "ts long, robot_id string, run_id string, task_state string, current_edge string"
    ticks = spark.createDataFrame([(t * 1000, "R1", "r", "moving", "E1") for t in range(12)], columns)
    ticks.repartition(12, "ts").write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "tables" / "telemetry.parquet"))
    S.stream_deadlocks(spark, str(tmp_path / "tables"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    read = [line for f in (tmp_path / "checkpoint" / "sources" / "0").iterdir() if f.name.isdigit() for line in f.read_text().splitlines()[1:]]
    assert len(read) == 12 and all('"batchId":0' in line for line in read)


class FirstState:
    """The state of a key that is seen for the first time, before there is a watermark."""

    exists = hasTimedOut = False

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, _):
        pass

    def update(self, saved):
        self.saved = saved[0]


def test_only_the_times_of_quiet_ticks_are_kept_for_warnings():
    # made-up ticks: one of 1000 crosses a soft limit
    ticks = pd.DataFrame({"ts": range(1, 1001), "row_hash": range(1000), "motor_temp": 35.0, "motor_current": 1.5, "battery_pct": 90.0})
    ticks.loc[7, "motor_temp"] = 50.0
    state = FirstState()
    assert not list(S._warning_state_fn(DEFAULT_RULES, 3, 60_000, 90_000)(("r", "R1"), [ticks], state))
    assert '"buf": [[8, 7, 50.0, 1.5, 90.0]]' in state.saved and len(state.saved) < 8000


def test_only_the_newest_ticks_of_a_batch_reach_the_fleet_state():
    # made-up ticks; R1 without a run is a robot of its own
    rows = [(None, "R1", 1), (None, "R1", 3), (None, "R1", 3), ("r", "R1", 2), ("r", "R1", 1)]
    batch = pa.RecordBatch.from_pylist([dict(zip(("run_id", "robot_id", "ts"), row)) for row in rows])
    (kept,) = archive.newest_of_batches([batch])
    assert [tuple(row.values()) for row in kept.to_pylist()] == [(None, "R1", 3), (None, "R1", 3), ("r", "R1", 2)]


def test_a_stream_keeps_few_state_partitions(spark, tmp_path):
    # whatever the session uses for whole tables; its own setting stays
    name, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set(name, 3 * cores)
    try:
        S.stream_remediation(spark, os.path.join(data_root(), "sf0.001"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert spark.conf.get(name) == str(3 * cores)
    finally:
        spark.conf.set(name, before)
    partitions = [n for n in os.listdir(tmp_path / "checkpoint" / "state" / "0") if n.isdigit()]
    assert len(partitions) == 2 * cores


def test_late_ticks_are_dropped_in_few_batches(spark, tmp_path, monkeypatch):
    # made-up ticks, more than one batch of a stream that holds state
    folder, checkpoint = tmp_path / "tables", tmp_path / "checkpoint"
    ticks = spark.range(400).selectExpr("id * 1000 as ts", "'R1' as robot_id", "'r' as run_id")
    ticks.repartition(4).write.parquet(str(folder / "telemetry.parquet"))
    size = sum(f.stat().st_size for f in (folder / "telemetry.parquet").glob("*.parquet"))
    monkeypatch.setattr(S, "BATCH_BYTES", size // 3)
    S.drop_late_ticks(spark, str(folder), str(tmp_path / "out"), str(checkpoint))
    assert [n for n in os.listdir(checkpoint / "commits") if n.isdigit()] == ["0"]
