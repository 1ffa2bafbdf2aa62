import os

import pytest

from fleetlens.operators import incidents
from fleetlens.plans import review
from tests.conftest import assert_same, data_root, duck


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["incident_log", "goal_results", "limit_tradeoff"])
def test_equals_sql(spark, sf, name):
    folder = os.path.join(data_root(), sf)
    assert_same(getattr(review, name)(spark, folder), duck(folder).execute(getattr(review, f"{name.upper()}_SQL")).fetchall())


def test_incidents_meet_at_the_limit_and_over_hours(spark):
    # made-up alerts: a minute apart over an hour border, then a millisecond more; a lock that bridges two others
    hour = 3_600_000
    alerts = [("health", hour - 30_000, None, None, "A"), ("health", hour + 30_000, None, None, "A"), ("health", hour + 90_001, None, None, "A"),
              ("livelock", None, "1970-01-01 00:00:00", "1970-01-01 02:00:00", "B"), ("health", 2 * hour + 60_000, None, None, "B"),
              ("livelock", None, "no time", "1970-01-01 02:00:00", "B"), ("health", 5, None, None, "B"), ("health", None, None, None, "B")]
    rows = [(kind, ts, a, b, robot, None, None, ["motor_temp", None], None) for kind, ts, a, b, robot in alerts]
    schema = ("type string, ts long, window_start string, window_end string, robot_id string, run_id string, robots array<string>,"
              " threshold_reasons array<string>, channel string")
    # made-up labels: one touches B's incident at its last instant, one comes a millisecond later, one has no other end than its plan
    faults = [("B", "touches", 2 * hour + 60_000, None), ("B", "later", 2 * hour + 60_001, None), ("A", "early", 0, hour - 30_001)]
    labels = spark.createDataFrame([(None, r, f, "x", s, e, 0.0, 10.0, "p") for r, f, s, e in faults],
                                   "run_id string, robot_id string, fault_id string, fault_type string, start_ts long, end_ts long, start_time_s double, end_time_s double, params string")
    got = incidents.incident_log(spark.createDataFrame(rows, schema), labels).orderBy("robot_id", "start_ts").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("A", hour - 30_000, hour + 30_000, 2, ["health"], ["motor_temp"], []),
        ("A", hour + 90_001, hour + 90_001, 1, ["health"], ["motor_temp"], []),
        ("B", 0, 2 * hour + 60_000, 3, ["health", "livelock"], ["motor_temp"], ["touches"]),
    ]
