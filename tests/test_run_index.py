from fleetlens.operators import evaluation as EV


def test_new_entries_replace_stored_ones(spark, tmp_path):
    # made-up entries; the new one of run r1 is no later than the old one
    index = str(tmp_path / "index")
    schema = "run_type string, run_id string, timestamp long"
    assert EV.read_index(spark, index) is None
    EV.store_index(spark.createDataFrame([("old", "r1", 5), ("old", "r2", 6), ("old", None, 7)], schema), index)
    new = spark.createDataFrame([("new", "r1", 5), ("new", None, 1), ("new", "r3", 2)], schema)
    EV.store_index(EV.update_index(EV.read_index(spark, index), new), index)
    got = {(r.run_id, r.run_type) for r in EV.read_index(spark, index).collect()}
    assert got == {("r1", "new"), ("r2", "old"), (None, "new"), ("r3", "new")}
    # a version that was written but never published isn't read
    new.write.parquet(f"{index}/version-half")
    assert EV.read_index(spark, index).count() == 4
