"""The live system against the batch detectors, and archives of alerts. Records are made up where
the test builds them."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import detection
from fleetlens.sources import messages
from fleetlens.streaming import archive, live
from tests.conftest import data_root

RECORD = "topic string, partition int, offset long, key string, value string, broker_ts timestamp"


def expected_alerts(spark, folder):
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("topic_records", "road_nodes", "road_edges")}
    ticks = messages.decode_ticks(tables["topic_records"])[0].drop("partition", "offset").checkpoint()
    return detection.all_anomalies(ticks, tables["road_nodes"], tables["road_edges"])


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_live_alerts_equal_batch(spark, tmp_path, sf):
    folder = os.path.join(data_root(), sf)
    got = live.live_detection(spark, folder, str(tmp_path / "out"), str(tmp_path / "checkpoint")).checkpoint()
    assert same(got, expected_alerts(spark, folder))
    records = spark.read.parquet(f"{folder}/topic_records.parquet").where("topic = 'telemetry'")
    good, bad = messages.decode_ticks(records)
    assert spark.read.parquet(str(tmp_path / "out" / "fleet_state")).count() == good.count()
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == bad.count()


def test_live_alerts_after_a_restart(spark, tmp_path):
    # the records of the small tables in three files by event time, with a restart after the first
    source, folder = os.path.join(data_root(), "sf0.01"), str(tmp_path / "tables")
    for name in ("road_nodes", "road_edges"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    records = spark.read.parquet(f"{source}/topic_records.parquet").where("topic = 'telemetry'")
    ts = F.coalesce(F.get_json_object("value", "$.ts").try_cast("long"), F.lit(0))
    low, high = records.select(ts.alias("ts")).where("ts > 0").approxQuantile("ts", [0.3, 0.6], 0.0)
    parts = [ts <= low, (ts > low) & (ts <= high), ts > high]
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for i, part in enumerate(parts):
        records.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")
        if i != 1:
            got = live.live_detection(spark, folder, out, checkpoint)
        time.sleep(1.2)
    assert same(got, expected_alerts(spark, folder))


ALERTS = [
    ('{"type": "health", "ts": 5, "robot_id": "R1", "threshold_reasons": ["motor_temp"], "if_anomaly": 0, "motor_temp": 60}', True),
    (' {"type": "deadlock", "robots": [], "run_id": null, "more": {"x": [1]}}\n', True),
    ('{"type": "x", "robots": ["R1", null], "threshold_reasons": [1], "n_crossings": 3000000000, "motor_temp": "60", "ts": 1.5}', True),
    ('{"type": ""}', True),
    ('{"type": "007", "n_msgs": 3000000000, "Type": "y"}', True),
    ('{"type": 7}', False),
    ('{"ts": 5}', False),
    ('{"type": "health"} junk', False),
    ('{"type": "health"},0]junk', False),
    ('{"type": "health"', False),
    ('[{"type": "health"}]', False),
    ("null", False),
    ("", False),
    (None, False),
]


def test_alerts_are_archived_field_by_field(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    rows = [("anomalies", 0, i, None, value, None) for i, (value, _) in enumerate(ALERTS)] + [("telemetry", 0, 99, None, '{"type": "t"}', None)]
    spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(f"{folder}/topic_records.parquet")
    for _ in range(2):  # a second call finds nothing new
        got = {r.offset: r for r in archive.archive_alerts(spark, folder, out, str(tmp_path / "checkpoint")).collect()}
        assert sorted(got) == [i for i, (_, good) in enumerate(ALERTS) if good]
    assert sorted(r.offset for r in spark.read.parquet(f"{out}/quarantine").collect()) == [i for i, (_, good) in enumerate(ALERTS) if not good]
    assert [got[i].type for i in range(5)] == ["health", "deadlock", "x", "", "007"]
    assert (got[0].ts, got[0].threshold_reasons, got[0].motor_temp) == (5, ["motor_temp"], 60.0)
    assert got[1].robots == [] and got[1].run_id is None
    assert all(got[2][c] is None for c in ("robots", "threshold_reasons", "n_crossings", "motor_temp", "ts"))
    assert got[4].n_msgs == 3000000000


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_archived_alerts_equal_plain_parsing(spark, sf):
    folder = os.path.join(data_root(), sf)
    want = {}
    for r in spark.read.parquet(f"{folder}/topic_records.parquet").where("topic = 'anomalies'").collect():
        try:
            value = json.loads(r.value or "")
        except ValueError:
            continue
        if isinstance(value, dict) and isinstance(value.get("type"), str):
            want[r.partition, r.offset] = (value["type"], value.get("robot_id"), value.get("robots"))
    got = {(r.partition, r.offset): (r.type, r.robot_id, r.robots) for r in archive.archive_alerts(spark, folder).collect()}
    assert got == want
