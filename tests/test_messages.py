"""Broker records, made up for the test: what counts as one JSON object."""

import os

import pytest

from fleetlens.sources import messages, tables

VALUES = {
    '{"robot_id": "R1", "ts": 5}': "ok",
    ' \n{"robot_id": "R1"}\n': "ok",
    '{"ts": 5}': "missing_id",
    '{"robot_id": "R1"} {"robot_id": "R2"}': "malformed",
    '{"robot_id": "R1"},{"robot_id": "R2"}': "malformed",
    '{"robot_id": "R1"}],[{"robot_id": "R2"}': "malformed",
    '{"robot_id": "R1"}junk}': "malformed",
    '{"robot_id": "R1"},0]junk': "malformed",
    '{"robot_id": "R1"': "malformed",
    "[1]": "malformed",
    "\t\n": "empty",
    "": "empty",
    None: "empty",
}


def test_record_status(spark):
    rows = [("telemetry", 0, i, v) for i, v in enumerate(VALUES)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
    got = {r["offset"]: r["status"] for r in messages.decode_messages(df).collect()}
    assert [got[i] for i in range(len(VALUES))] == list(VALUES.values())


def test_history_skips_empty_files_only(spark, tmp_path):
    path = str(tmp_path / "history")
    df = spark.range(3).coalesce(1)
    df.write.parquet(path)
    open(os.path.join(path, "part-9.parquet"), "w").close()
    assert tables.read_history(spark, path, df.schema).count() == 3
    with open(os.path.join(path, "part-8.parquet"), "w") as f:
        f.write("damaged")
    with pytest.raises(Exception):
        tables.read_history(spark, path, df.schema).count()


def test_filters_on_decoded_records_do_not_parse_them_again(spark, capsys):
    # a made-up record; only the plans matter
    records = spark.createDataFrame([("telemetry", 0, 1, None, '{"ts": 1, "robot_id": "R1"}', None)], "topic string, partition int, offset long, key string, value string, broker_ts timestamp")
    decoded = messages.decoded_ticks(records)

    def parsers(df):
        df.explain()
        return capsys.readouterr().out.lower().count("parsejson")

    assert parsers(decoded) == parsers(decoded.where("ok").select("ts")) > 0


def test_checks_of_a_record_share_its_parsing(spark, capsys):
    # a made-up record; only the plan matters
    records = spark.createDataFrame([('{"ts": 1}',)], "value string")
    messages.with_parsed(records).explain()
    assert 0 < capsys.readouterr().out.lower().count("parsejson") <= 3
