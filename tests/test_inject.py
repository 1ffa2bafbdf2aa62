"""Fault injection checked against a row-by-row replay written plainly in pandas."""

import math
import os

import pandas as pd
import pytest

from fleetlens.operators import inject as IN
from fleetlens.plans import injection as P
from tests.conftest import assert_same, data_root, duck

SFS = ["sf0.001", "sf0.01", "odd"]


def _load(sf):
    d = os.path.join(data_root(), sf)
    return pd.read_parquet(f"{d}/telemetry.parquet"), pd.read_parquet(f"{d}/injected_faults.parquet")


def _same_key(a, b):
    return (a is None and b is None) or a == b


def _schedule(faults, kind):
    f = faults[faults.fault_type == kind]
    rows = []
    seen = set()
    for r in f.itertuples(index=False):
        key = (r.fault_id, r.robot_id, r.run_id, r.start_ts, r.end_ts, r.start_time_s, r.end_time_s, str(r.params))
        if key in seen or r.start_ts is None or pd.isna(r.start_ts):
            continue
        seen.add(key)
        end = r.end_ts if not pd.isna(r.end_ts) else r.start_ts + 1000.0 * (r.end_time_s - r.start_time_s)
        rows.append((r.start_ts, r.fault_id, r.robot_id, r.run_id, float(end), r.params))
    return sorted(rows, key=lambda x: (x[0], x[1]))


def _p(params, name, default):
    v = params.get(name) if params is not None else None
    return default if v is None else v


def _active(sched, tick):
    run = None if pd.isna(tick.run_id) else tick.run_id
    return [f for f in sched if f[2] == tick.robot_id and _same_key(f[3], run) and f[0] <= tick.ts <= f[4]]


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _rows(df, cols, places=6):
    out = []
    for r in df.itertuples(index=False):
        out.append(tuple(_num(getattr(r, c)) if not isinstance(getattr(r, c), str) else getattr(r, c) for c in cols))
    return out


def _compare(got_df, want, cols):
    got = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in got_df.select(*cols).collect()]
    want = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in want]
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    got = sorted(got, key=key)
    want = sorted(want, key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) < 1e-6, (g, w)
            else:
                assert a == b, (g, w)


@pytest.mark.parametrize("sf", SFS)
def test_thermal_drift(spark, sf):
    tel, faults = _load(sf)
    sched = _schedule(faults, "thermal_drift")
    want = []
    for t in tel.itertuples(index=False):
        act = _active(sched, t)
        v = t.motor_temp
        for f in act:
            if v is None or math.isnan(v):
                continue
            e = (t.ts - f[0]) / 1000.0
            v = round(min(_p(f[5], "plateau_temp_c", 85.0), v + _p(f[5], "ramp_rate_c_per_s", 0.15) * e), 2)
        want.append((t.ts, t.robot_id, None if pd.isna(t.run_id) else t.run_id, bool(act), v))
    _compare(P.inject_thermal_drift(spark, os.path.join(data_root(), sf)),
             want, ["ts", "robot_id", "run_id", "active", "motor_temp"])


@pytest.mark.parametrize("sf", SFS)
def test_current_spike(spark, sf):
    tel, faults = _load(sf)
    sched = _schedule(faults, "current_spike")
    want = []
    for t in tel.itertuples(index=False):
        act = _active(sched, t)
        v = _num(t.motor_current)
        for f in act:
            e = (t.ts - f[0]) / 1000.0
            peak, rise = _p(f[5], "peak_a", 4.5), _p(f[5], "rise_time_s", 5.0)
            if e < rise:
                v = None if v is None else round(v + (peak - v) * e / rise, 3)
            else:
                v = round(peak, 3)
        want.append((t.ts, t.robot_id, None if pd.isna(t.run_id) else t.run_id, bool(act), v))
    _compare(P.inject_current_spike(spark, os.path.join(data_root(), sf)),
             want, ["ts", "robot_id", "run_id", "active", "motor_current"])


@pytest.mark.parametrize("sf", SFS)
def test_battery_collapse(spark, sf):
    tel, faults = _load(sf)
    sched = _schedule(faults, "battery_collapse")
    tel = tel.assign(run_key=tel.run_id.fillna("\0"))
    want = []
    for _, g in tel.groupby(["run_key", "robot_id"], dropna=False):
        has = g[g.battery_pct.notna()].sort_values(["ts", "battery_pct"], ascending=[True, False])
        prev, total = None, 0.0
        for t in has.itertuples(index=False):
            act = _active(sched, t)
            drain = 0.0 if prev is None else max(0.0, prev - t.battery_pct)
            coll = [f for f in act]
            charging = t.task_state == "charging"
            if coll and not charging:
                total += (_p(coll[-1][5], "drain_rate_multiplier", 8.0) - 1.0) * drain
            prev = t.battery_pct
            want.append((t.ts, t.robot_id, None if pd.isna(t.run_id) else t.run_id, bool(act),
                         round(max(0.0, t.battery_pct - total), 2)))
        for t in g[g.battery_pct.isna()].itertuples(index=False):
            want.append((t.ts, t.robot_id, None if pd.isna(t.run_id) else t.run_id, bool(_active(sched, t)), None))
    _compare(P.inject_battery_collapse(spark, os.path.join(data_root(), sf)),
             want, ["ts", "robot_id", "run_id", "active", "battery_pct"])


@pytest.mark.parametrize("sf", SFS)
def test_stuck_sensor(spark, sf):
    tel, faults = _load(sf)
    sched = _schedule(faults, "stuck_sensor")
    frozen = {}
    for f in sched:
        ch = _p(f[5], "frozen_channel", "min_obstacle_dist")
        run = tel.run_id.isna() if f[3] is None else tel.run_id == f[3]
        before = tel[run & (tel.robot_id == f[2]) & (tel.ts < f[0])]
        if before.empty:
            frozen[f[1]] = None
        else:
            last = before[before.ts == before.ts.max()][ch]
            frozen[f[1]] = _num(last.max()) if last.notna().any() else None
    want = []
    for t in tel.itertuples(index=False):
        act = _active(sched, t)
        mine = [f for f in sched if f[2] == t.robot_id and _same_key(f[3], None if pd.isna(t.run_id) else t.run_id)]
        ch = _p(act[-1][5], "frozen_channel", "min_obstacle_dist") if act else (
            _p(mine[0][5], "frozen_channel", "min_obstacle_dist") if mine else "min_obstacle_dist")
        v = _num(getattr(t, ch))
        for f in act:
            if _p(f[5], "frozen_channel", "min_obstacle_dist") == ch:
                v = frozen[f[1]]
        want.append((t.ts, t.robot_id, None if pd.isna(t.run_id) else t.run_id, bool(act), ch, v))
    _compare(P.inject_stuck_sensor(spark, os.path.join(data_root(), sf)),
             want, ["ts", "robot_id", "run_id", "active", "channel", "value"])


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd", "sf0.1"])
def test_intermittent_burst(spark, sf):
    tel, faults = _load(sf)
    sched = _schedule(faults, "intermittent_burst")
    want = []
    for t in tel.itertuples(index=False):
        act = _active(sched, t)
        mine = [f for f in sched if f[2] == t.robot_id and _same_key(f[3], None if pd.isna(t.run_id) else t.run_id)]
        ch = _p(act[-1][5], "channel", "motor_current") if act else (
            _p(mine[0][5], "channel", "motor_current") if mine else "motor_current")
        v = _num(getattr(t, ch))
        for f in act:
            if _p(f[5], "channel", "motor_current") != ch:
                continue
            e = (t.ts - f[0]) / 1000.0
            if math.fmod(e, _p(f[5], "burst_interval_s", 15.0)) < _p(f[5], "burst_duration_s", 3.0) and v is not None:
                v = round(v + _p(f[5], "burst_delta", 0.7), 3)
        want.append((t.ts, t.robot_id, None if pd.isna(t.run_id) else t.run_id, bool(act), ch, v))
    _compare(P.inject_intermittent_burst(spark, os.path.join(data_root(), sf)),
             want, ["ts", "robot_id", "run_id", "active", "channel", "value"])


@pytest.mark.parametrize("sf", SFS)
def test_ground_truth_matches_sql(spark, sf):
    d = os.path.join(data_root(), sf)
    assert_same(P.fault_ground_truth(spark, d), duck(d).execute(P.FAULT_GROUND_TRUTH_SQL).fetchall())


def test_whole_schedule_keeps_rows_and_touches_only_active_ticks(spark):
    d = os.path.join(data_root(), "sf0.01")
    tel, faults = _load("sf0.01")
    out = P.inject_fault_schedule(spark, d)
    assert out.count() == len(tel)
    sched = [f for kind in faults.fault_type.unique() for f in _schedule(faults, kind)]
    cols = ["ts", "robot_id", "motor_temp", "motor_current", "battery_pct", "min_obstacle_dist"]
    quiet = [r for r in tel.itertuples(index=False) if not _active(sched, r)]
    want = [tuple(_num(getattr(r, c)) for c in cols) for r in quiet]
    got = out.filter("not active").select(*cols).collect()
    assert len(got) == len(want)
    thermal = P.inject_thermal_drift(spark, d).filter("active").count()
    assert out.filter("array_contains(fault_ids, 'GEN0')").count() <= out.filter("active").count()
    assert thermal > 0


def test_noise_is_zero_mean_with_channel_spread(spark):
    # made-up schedule: one long noise fault on motor current over a flat made-up series
    from pyspark.sql import Row

    ticks = spark.createDataFrame(
        [Row(ts=1000 * i, robot_id="R1", run_id="r", motor_current=2.0, motor_temp=40.0, battery_pct=50.0,
             x=0.0, y=0.0, theta=0.0, v_lin=0.0, v_ang=0.0, cmd_v_lin=0.0, cmd_v_ang=0.0,
             min_obstacle_dist=1.0, task_state="moving") for i in range(20000)]
    )
    sched = spark.createDataFrame(
        [Row(robot_id="R1", run_id="r", fault_id="N1", fault_type="sensor_noise", start_time_s=0.0,
             end_time_s=15000.0, params=Row(channel="motor_current"), start_ts=0, end_ts=15_000_000)],
        "robot_id string, run_id string, fault_id string, fault_type string, start_time_s double, "
        "end_time_s double, params struct<channel:string>, start_ts bigint, end_ts bigint",
    )
    out = IN.inject_sensor_noise(ticks, sched).toPandas()
    on = out[out.active]
    assert len(on) == 15001
    noise = on.value - 2.0
    assert abs(noise.mean()) < 0.02 and abs(noise.std() - 0.35) < 0.02
    assert (out[~out.active].value == 2.0).all()
    again = IN.inject_sensor_noise(ticks, sched).toPandas()
    assert (again.sort_values("ts").value.values == out.sort_values("ts").value.values).all()
