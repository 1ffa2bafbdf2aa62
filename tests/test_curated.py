import os
from datetime import date, datetime, timedelta

import pytest

from fleetlens.sources import messages as MS
from fleetlens.sources.tables import Tables
from fleetlens.streaming import curated
from tests.conftest import data_root


def files_by_day(table):
    return {day.name: sorted(f.name for f in day.glob("*.parquet")) for day in table.glob("day=*")}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stored_table_equals_latest_deliveries(spark, sf):
    folder = os.path.join(data_root(), sf)
    newest = {}
    for r in MS.decoded_ticks(Tables(spark, folder).topic_records).where("ok").collect():
        key, order = (r.run_id, r.robot_id, r.ts), (r.record.broker_ts, r.record.partition, r.record.offset)
        if key not in newest or order > newest[key][0]:
            day = date(1970, 1, 1) + timedelta(days=r.ts // 86_400_000)
            newest[key] = (order, (*(r[c] for c in curated.TELEMETRY_COLUMNS), day))
    got = curated.curate_telemetry(spark, folder).collect()
    assert sorted(str(tuple(r)) for r in got) == sorted(str(row) for _, row in newest.values())


def test_late_and_repeated_records_over_several_runs(spark, tmp_path):
    # made-up records: R1's first tick is corrected late, then an old delivery comes again; day 2 gets nothing new
    records, table, checkpoint = tmp_path / "tables" / "topic_records.parquet", tmp_path / "table", str(tmp_path / "checkpoint")

    def arrive(*rows):
        values = [("telemetry", 0, offset, "R1", f'{{"ts": {ts}, "robot_id": "R1", "x": {x}}}', datetime(2026, 3, 5, 0, 0, offset)) for offset, ts, x in rows]
        schema = "topic string, partition int, offset long, key string, value string, broker_ts timestamp"
        spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(str(records))
        got = curated.curate_telemetry(spark, str(tmp_path / "tables"), str(table), checkpoint).collect()
        return sorted((r.ts, r.x, r.day.day) for r in got)

    day = 86_400_000
    assert arrive((1, 0, 1.0), (2, day, 2.0)) == [(0, 1.0, 1), (day, 2.0, 2)]
    before = files_by_day(table)
    assert arrive((5, 0, 9.0)) == [(0, 9.0, 1), (day, 2.0, 2)]
    assert arrive((1, 0, 1.0), (3, 5, "null")) == [(0, 9.0, 1), (5, None, 1), (day, 2.0, 2)]
    after = files_by_day(table)
    assert after["day=1970-01-02"] == before["day=1970-01-02"] and after["day=1970-01-01"] != before["day=1970-01-01"]
    assert all(len(files) == 1 for files in after.values())
    assert not list((tmp_path / "checkpoint-merged").glob("batch-*"))


def test_merged_days_left_by_a_run_that_died_are_used(spark, tmp_path, sf0001):
    table, checkpoint = str(tmp_path / "table"), tmp_path / "checkpoint"
    whole = curated.curate_telemetry(spark, sf0001, str(tmp_path / "whole"), str(tmp_path / "other"))
    ticks = curated.latest_deliveries(curated.delivered_ticks(Tables(spark, sf0001).topic_records))
    ticks.write.parquet(f"{checkpoint}-merged/batch-0")
    got = curated.curate_telemetry(spark, sf0001, table, str(checkpoint))
    assert got.count() == whole.count() > 0 and got.exceptAll(whole).count() == 0
