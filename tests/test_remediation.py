import os

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import remediation as P
from tests.conftest import assert_same, data_root, duck


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["remediation_commands", "robot_lifecycle"])
def test_matches_sql(spark, sf, name):
    d = os.path.join(data_root(), sf)
    assert_same(getattr(P, name)(spark, d), duck(d).execute(getattr(P, name.upper() + "_SQL")).fetchall())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_each_reserve_dispatched_once_per_run(spark, sf):
    d = os.path.join(data_root(), sf)
    rows = P.assign_reserves(spark, d).collect()
    cmds = [r for r in P.remediation_commands(spark, d).collect() if r.command == "go_to_repair"]
    assert len(rows) <= len(cmds)
    taken = [(r.run_id, r.reserve_robot_id) for r in rows if r.reserve_robot_id]
    assert len(taken) == len(set(taken))
    for r in rows:
        assert (r.reserve_robot_id is None) == (r.goal_sequence is None)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_equals_plain_search(spark, sf):
    folder = os.path.join(data_root(), sf)
    table = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("operator_actions", "telemetry", "road_nodes")}
    actions = [tuple(r) for r in table["operator_actions"].select("run_id", "robot_id", "ts", "action").collect()]
    repair = {r.id for r in table["road_nodes"].where("kind = 'repair'").collect()}
    heading = [tuple(r) for r in table["telemetry"].where(F.col("goal_node").isin(*repair)).select("run_id", "robot_id", "ts").collect()]
    reserves = {(r.run_id, r.robot_id, r.ts): r.reserve_robot_id for r in P.assign_reserves(spark, folder).collect()}
    want = set()
    for c in P.remediation_commands(spark, folder).collect():
        key = (c.run_id, c.robot_id)
        later = sorted((a[2], a[3] != "decommission", a[3]) for a in actions if a[:2] == key and a[2] >= c.ts)
        released, by = (later[0][0], later[0][2]) if later else (None, None)
        left = [h[2] for h in heading if h[:2] == key and c.ts <= h[2] and (released is None or h[2] <= released)]
        left_ts = min(left) if left and c.command == "go_to_repair" else None
        out_s = None if released is None else (released - c.ts) / 1000
        want.add((*key, c.ts, c.command, left_ts, reserves.get((*key, c.ts)), released, by, out_s))
    got = [tuple(r) for r in P.remediation_report(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
