import random

import numpy as np
import pytest

from fleetlens.operators import faults as FA

HOUR = 3_600_000


def test_intervals_over_hour_borders(spark):
    # made-up labels: over a border, touching one, from the first hour on without a known end, backwards
    labels = [
        ("r", "A", "f1", "long", HOUR - 5, 3 * HOUR + 5), ("r", "A", "f2", "edge", HOUR, HOUR),
        (None, "A", "f3", "open", 10, 10**17), ("r", "B", "f4", "backwards", 50, 40),
    ]
    faults = spark.createDataFrame(
        [(*row, 0.0, 0.0, "x") for row in labels],
        "run_id string, robot_id string, fault_id string, fault_type string, start_ts long, end_ts long,"
        " start_time_s double, end_time_s double, params string",
    )
    times = [0, 10, 45, HOUR - 6, HOUR - 5, HOUR, 2 * HOUR, 3 * HOUR + 5, 3 * HOUR + 6, 50 * HOUR]
    ticks = [(ts, robot, run) for ts in times for robot, run in (("A", "r"), ("A", None), ("B", "r"))]
    got = FA.label_fault_windows(spark.createDataFrame(ticks, "ts long, robot_id string, run_id string"), faults).collect()
    want = [
        (ts, robot, run, sorted({t for fr, fb, _, t, s, e in labels if (fr, fb) == (run, robot) and s <= ts <= e}))
        for ts, robot, run in ticks
    ]
    assert sorted(((r.ts, r.robot_id, r.run_id, r.fault_types) for r in got), key=str) == sorted(want, key=str)
    assert all(r.in_fault == bool(r.fault_types) for r in got)


@pytest.mark.parametrize("few", [1, 100_000])
def test_quantiles_by_histogram_are_exact(spark, few):
    rng = random.Random(3)
    columns = {
        "skewed": [rng.lognormvariate(0, 4) for _ in range(3000)],
        "ties": [float(rng.choice((1, 1, 1, 2, 900))) for _ in range(2000)],
        "one": [7.5],
        "neighbours": [1.0, np.nextafter(1.0, 2), np.nextafter(1.0, 0)] * 50,
    }
    values = spark.createDataFrame([(c, float(v)) for c, vs in columns.items() for v in vs], "channel string, value double")
    for p in (0.005, 0.5, 1.0):
        got = {r.channel: (r.quantile, r.n) for r in FA.exact_quantiles(values, dict.fromkeys(columns, p), 16, few).collect()}
        for c, vs in columns.items():
            assert got[c] == (pytest.approx(np.quantile(vs, p), rel=1e-12), len(vs)), (c, p)
