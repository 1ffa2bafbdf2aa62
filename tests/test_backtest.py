"""Replayed forecasts against single passes. Readings are made up where the test builds them."""

import math
import os
import random

from fleetlens.operators import backtest, forecast
from fleetlens.sources.tables import scratch_dir
from tests.conftest import data_root

COLUMNS = "ts long, robot_id string, run_id string, motor_temp double, motor_current double, battery_pct double"


def made_up_ticks():
    """Three runs with ramps, silences, nulls and NaN, over two hours."""
    rng = random.Random(3)
    rows = []
    for run, start, seconds in (("a", 1_000_000_003_000, 1500), (None, 1_000_000_000_000, 900), ("b", 3_599_400_000 * 300, 1500)):
        for robot in ("R1", "R2"):
            rate, t = rng.uniform(0.01, 0.08), 0.0
            while t < seconds:
                t += rng.choice([0.5, 0.5, 1.0, 2.5, 5.0, 40.0 if rng.random() < 0.05 else 1.0])
                temp = rng.choice([None, math.nan]) if rng.random() < 0.03 else 35 + rate * t + rng.gauss(0, 0.3)
                rows.append((start + int(1000 * t), robot, run, temp, 1.5 + rate * t / 20, 90 - t / 15))
    return rows


def single_passes(spark, ticks, runs):
    out = {}
    for run, first, last in runs:
        for now in range(first + backtest.PASS_MS, last + 1, backtest.PASS_MS):
            for r in forecast.forecast_failures(ticks, now, run).collect():
                out[r.run_id, r.robot_id, r.channel, now] = (r.predicted_crossing_ts, r.lead_time_s)
    return out


def test_all_passes_equal_single_ones(spark):
    rows = made_up_ticks()
    ticks = spark.createDataFrame(rows, COLUMNS).repartition(3).checkpoint()
    got = {tuple(r[:4]): r for r in backtest.backtest(spark, ticks, scratch_dir(spark, "test")).collect()}
    starts = {run: min(r[0] for r in rows if r[2] == run) for run in ("a", None, "b")}
    # some passes of each run, in three groups
    some = [(run, starts[run] + k * backtest.PASS_MS, starts[run] + (k + 1) * backtest.PASS_MS) for run in starts for k in (3, 17, 29)]
    want = single_passes(spark, ticks, some)
    assert len(want) > 20
    times = {(run, first + backtest.PASS_MS) for run, first, _ in some}
    assert {k for k in got if (k[0], k[3]) in times} == set(want)
    for key, (crossing, lead) in want.items():
        assert abs(got[key].predicted_crossing_ts - crossing) <= 1 and abs(got[key].lead_time_s - lead) < 0.002
    place = {"motor_temp": 3, "motor_current": 4, "battery_pct": 5}
    for key, r in got.items():
        run, robot, channel, now = key
        value, (critical, direction, _) = place[channel], forecast.CRITICAL[channel]
        past = [
            t[0] for t in rows
            if t[1] == robot and t[2] == run and now <= t[0] <= now + 1_800_000 and t[value] is not None
            and (t[value] >= critical if direction == "above" else t[value] <= critical)
        ]
        assert r.actual_ts == (min(past) if past else None)
        assert r.error_s == (None if not past else (r.predicted_crossing_ts - min(past)) / 1000)


def test_backtest_of_the_tables(spark):
    from fleetlens.plans.forecasting import backtest_forecasts

    tested = backtest_forecasts(spark, os.path.join(data_root(), "odd"))
    assert tested.columns == ["run_id", "robot_id", "channel", "predicted_at_ts", "predicted_crossing_ts", "lead_time_s", "actual_ts", "error_s"]
    assert tested.count() == tested.select(*tested.columns[:4]).distinct().count()
