import pytest

from fleetlens.operators import inject as IN
from fleetlens.plans import monitoring


def test_fault_requests(spark):
    # made-up requests: a known robot, a random one, an unknown one, one without defaults needed
    roster = spark.createDataFrame([("r", "A", 1), ("r", "B", 2)], "run_id string, robot_id string, seq long")
    schema = "run_id string, request_no int, robot_id string, fault_type string, start_time_s double, duration_s double"
    rows = [("r", 0, "B", "current_spike", 5.0, 7.0), ("r", 1, "random", "stuck_sensor", None, None), ("r", 2, "Z", "thermal_drift", 1.0, None)]
    got = {r.fault_id: r for r in IN.resolve_fault_schedule(spark.createDataFrame(rows, schema), roster).collect()}
    assert (got["GEN0"].robot_id, got["GEN0"].start_time_s, got["GEN0"].end_time_s) == ("B", 5.0, 12.0)
    assert (got["GEN1"].start_time_s, got["GEN1"].end_time_s) == (0.0, 60.0)
    assert {got["GEN1"].robot_id, got["GEN2"].robot_id} <= {"A", "B"}
    assert got["GEN2"].params.plateau_temp_c is not None and got["GEN2"].params.peak_a is None
    wrong = spark.createDataFrame([("r", 0, "A", "thermal_drfit", 0.0, 1.0)], schema)
    with pytest.raises(Exception, match="unknown fault type: thermal_drfit"):
        IN.resolve_fault_schedule(wrong, roster).collect()


def test_alerts_in_force(spark, tmp_path):
    # made-up lock alerts, 10 s apart; window ends are text in UTC
    alerts = [
        ("livelock", "r", "A", None, None, "2027-01-01 00:00:10"), ("deadlock", "r", None, ["A", "B"], "e1", "2027-01-01 00:00:20"),
        ("livelock", "r", "A", None, None, "2027-01-01 00:00:20"), ("health", "r", "C", None, None, "2027-01-01 00:00:20"),
    ]
    schema = "type string, run_id string, robot_id string, robots array<string>, current_edge string, window_end string"
    spark.createDataFrame(alerts, schema).write.parquet(f"{tmp_path}/anomalies.parquet")

    def robots(**options):
        return sorted((r.robot_id, r.type) for r in monitoring.active_alerts(spark, str(tmp_path), **options).collect())

    assert robots() == [("A", "deadlock"), ("B", "deadlock")]
    at = 1_798_761_600_000
    assert robots(as_of_ms=at + 15_000) == [("A", "livelock")]
    assert robots(as_of_ms=at + 19_000) == []
    assert robots(as_of_ms=at + 19_000, ttl_s=9) == [("A", "livelock")]
