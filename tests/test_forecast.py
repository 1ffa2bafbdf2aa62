import os
from statistics import median

import pytest
from pyspark.sql import Row

from fleetlens.operators import forecast as FC
from fleetlens.plans import forecasting as P
from tests.conftest import assert_same, data_root, duck

START = 1_800_000_000_000


def _ticks(spark, rows):
    # every tick handed to this helper is made up for the tests
    cols = "ts robot_id run_id motor_temp motor_current battery_pct".split()
    return spark.createDataFrame([Row(**dict(zip(cols, r))) for r in rows],
                                 "ts long, robot_id string, run_id string, motor_temp double, "
                                 "motor_current double, battery_pct double")


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "name",
    ["resample_mean", "interpolate_gaps", "linear_trend", "forecast_failures"],
)
def test_matches_sql(spark, sf, name):
    d = os.path.join(data_root(), sf)
    want = duck(d).execute(getattr(P, name.upper() + "_SQL")).fetchall()
    assert_same(getattr(P, name)(spark, d), want)


def test_ramp_forecast_hits_analytic_crossing(spark):
    # made-up ramp: 60 C rising 0.05 C/s, sampled every 2 s for 400 s, reaches 85 C at 500 s
    rows = [(START + 2000 * i, "R1", "run", 60.0 + 0.05 * 2 * i, 2.0, 80.0) for i in range(201)]
    df = _ticks(spark, rows)
    got = FC.forecast_failures(df, START + 400_000, "run").collect()
    assert [r.channel for r in got] == ["motor_temp"]
    r = got[0]
    assert abs(r.predicted_crossing_ts - (START + 500_000)) < 10_000
    assert abs(r.lead_time_s - 100.0) < 10
    assert r.n_points == 61 and r.model == "linear least squares"


def test_flat_and_wrong_way_series_are_not_forecast(spark):
    rows = [(START + 2000 * i, "R1", None, 50.0, 4.4 - 0.001 * i, 80.0) for i in range(200)]
    assert FC.forecast_failures(_ticks(spark, rows), START + 398_000, None).count() == 0


def test_gaps_filled_on_the_line_between_neighbours(spark):
    # made-up series with a 3-bucket hole and a NaN-only bucket
    rows = [
        (START, "R1", None, 10.0, None, None),
        (START + 1000, "R1", None, 20.0, None, None),
        (START + 20_000, "R1", None, 35.0, None, None),
        (START + 25_000, "R1", None, float("nan"), None, None),
        (START + 30_000, "R1", None, 5.0, None, None),
    ]
    got = FC.interpolate_gaps(FC.resample_mean(_ticks(spark, rows))).orderBy("bucket_ts").collect()
    assert [(r.bucket_ts - START, r.mean, r.filled) for r in got] == [
        (0, 15.0, False),
        (5000, 20.0, True),
        (10000, 25.0, True),
        (15000, 30.0, True),
        (20000, 35.0, False),
        (25000, 20.0, True),
        (30000, 5.0, False),
    ]
    trend = FC.linear_trend(FC.interpolate_gaps(FC.resample_mean(_ticks(spark, rows)))).collect()
    assert trend[0].n_points == 7


def test_single_bucket_has_no_line(spark):
    rows = [(START, "R1", "a", 1.0, None, None), (START + 10, "R1", "a", 3.0, None, None)]
    got = FC.linear_trend(FC.interpolate_gaps(FC.resample_mean(_ticks(spark, rows)))).collect()
    assert len(got) == 1 and got[0].slope_per_s is None and got[0].intercept is None


def test_passes_append_and_empty_pass_writes_nothing(spark, tmp_path):
    rows = [(START + 2000 * i, "R1", "run", 60.0 + 0.1 * i, 2.0, 80.0) for i in range(201)]
    df = _ticks(spark, rows)
    out = str(tmp_path / "predictions")
    P.forecast_pass(df, START + 300_000, "run", out, explicit_run=True)
    P.forecast_pass(df, START + 400_000, "run", out, explicit_run=True)
    P.forecast_pass(df, START + 400_000, "other", out, explicit_run=True)
    stored = spark.read.parquet(out)
    assert sorted(r.predicted_at_ts - START for r in stored.collect()) == [300_000, 400_000]


def test_history_without_run_column_is_a_null_run(spark):
    rows = [(START + 2000 * i, "R1", None, 60.0 + 0.1 * i, 2.0, 80.0) for i in range(201)]
    df = _ticks(spark, rows).drop("run_id")
    got = P.forecast_pass(df).collect()
    assert len(got) == 1 and got[0].run_id is None


def test_forecasts_on_known_ramps(spark, sf001):
    from fleetlens.plans import injection

    rows = injection.forecast_error(spark, sf001).collect()
    for channel in FC.FORECAST_CHANNELS:
        found = [r for r in rows if r.channel == channel and r.error_s is not None]
        assert found and all(r.mae_s < 10 for r in found)
        assert median([abs(r.error_s) for r in found]) < 5


def test_ramp_without_noise_is_off_by_half_a_bucket(spark):
    # made-up ticks: level readings with a trend of their own in the battery, and one lone tick
    ticks = [("r", "A", 300_000 + 1000 * s, 35.0, 1.5, 90.0 - 0.01 * s) for s in range(300)] + [("r", "B", 7, 35.0, None, float("nan"))]
    nominal = spark.createDataFrame(ticks, "run_id string, robot_id string, ts long, motor_temp double, motor_current double, battery_pct double")
    got = {(r.robot_id, r.channel): r for r in FC.ramp_errors(nominal).collect()}
    assert set(got) == {("A", "motor_temp"), ("A", "motor_current"), ("A", "battery_pct"), ("B", "motor_temp")}
    for (robot, channel), lead in {("A", "motor_temp"): 200.0, ("A", "motor_current"): 200.0, ("A", "battery_pct"): 500.0}.items():
        row = got[robot, channel]
        assert row.expected_lead_time_s == pytest.approx(lead, abs=0.01) and row.error_s == pytest.approx(-2.0, abs=0.01)
    assert got["B", "motor_temp"].error_s is None
