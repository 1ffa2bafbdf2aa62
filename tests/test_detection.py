import math

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.columns import TELEMETRY_COLUMNS
from fleetlens.operators import detect as D
from fleetlens.plans import detection as P
from tests.conftest import assert_same, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(P.detect_deadlocks, P.DETECT_DEADLOCKS_SQL), (P.detect_early_warnings, P.DETECT_EARLY_WARNINGS_SQL)],
    ids=["deadlocks", "early_warnings"],
)
def test_detector_matches_sql(spark, folder, job, sql):
    path = f"{data_root()}/{folder}"
    assert_same(job(spark, path), duck(path).execute(sql).fetchall())


def test_early_warnings_small_chunks_match(spark):
    from fleetlens.operators.detect import detect_early_warnings
    from fleetlens.sources.tables import Tables

    path = f"{data_root()}/odd"
    t = Tables(spark, path).telemetry
    a = detect_early_warnings(t, chunk_ms=120_000).collect()
    assert_same(detect_early_warnings(t), a)


def _tick(ts, temp=35.0, state="moving", robot="R1", x=5.0, goal="D"):
    return (ts, robot, None, x, 0.0, 0.0, 0.25, 0.0, 0.25, 0.0, 90.0, 1.5, temp, 3.5, state, "A-B", goal)


def _ticks(spark, rows):
    from fleetlens.functions.columns import TELEMETRY_COLUMNS

    types = {"ts": "bigint", "robot_id": "string", "run_id": "string", "task_state": "string", "current_edge": "string", "goal_node": "string"}
    schema = ", ".join(f"{c} {types.get(c, 'double')}" for c in TELEMETRY_COLUMNS)
    return spark.createDataFrame(rows, schema)


T0 = 1_800_000_000_000


def test_warning_latch_rules(spark):
    from fleetlens.operators.detect import detect_early_warnings

    # three crossings in a minute warn once; n falling to 1 keeps the latch, n = 0 releases it
    rows = [_tick(T0 + i * 1000, 50.0) for i in range(5)]
    rows += [_tick(T0 + 62_000 + i * 1000, 35.0) for i in range(3)]
    rows += [_tick(T0 + 63_500, 50.0)]
    rows += [_tick(T0 + 140_000 + i * 1000, 35.0) for i in range(3)]
    rows += [_tick(T0 + 150_000 + i * 1000, 50.0) for i in range(3)]
    rows += [_tick(T0 + 150_000, 50.0)]  # an exact repeat counts once
    got = sorted((r["ts"], r["n_crossings"]) for r in detect_early_warnings(_ticks(spark, rows)).collect())
    assert got == [(T0 + 2000, 3), (T0 + 152_000, 3)]


def test_crossing_exactly_sixty_seconds_old_counts(spark):
    from fleetlens.operators.detect import detect_early_warnings

    rows = [_tick(T0, 46.0), _tick(T0 + 30_000, 46.0), _tick(T0 + 60_000, 46.0)]
    got = [(r["ts"], r["n_crossings"]) for r in detect_early_warnings(_ticks(spark, rows)).collect()]
    assert got == [(T0 + 60_000, 3)]


def test_quiet_ticks_leave_one_row_a_chunk_and_channel(spark):
    # made-up ticks: an hour and a half without a crossing
    ticks = spark.range(0, 5400).selectExpr("1000 * id AS ts", "35D AS motor_temp", "1.5D AS motor_current", "90D AS battery_pct")
    ticks = ticks.select("*", *[F.lit("").alias(c) for c in TELEMETRY_COLUMNS if c not in ticks.columns])
    counts = D.warning_counts(ticks).groupBy("channel").count().collect()
    assert {row.channel: row["count"] for row in counts} == {"motor_temp": 2, "motor_current": 2, "battery_pct": 2}


def test_ticks_are_shuffled_once_to_count_crossings(spark, capsys):
    # made-up ticks: an exact repeat, and two that differ only in which of two texts is missing
    first, second = list(_tick(T0, temp=50.0)), list(_tick(T0, temp=50.0))
    first[-2:], second[-2:] = ["A", None], [None, "A"]
    counts = D.crossings_per_instant(_ticks(spark, [tuple(first), tuple(first), tuple(second)]))
    capsys.readouterr()
    counts.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert [r["_cnt_motor_temp"] for r in counts.collect()] == [2]
