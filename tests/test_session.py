"""Steps over large tables give each task a bounded share."""

import pytest

from fleetlens.functions import session
from fleetlens.plans import detection, injection


def test_benchmark_spreads_ticks_by_their_number(spark, sf0001, monkeypatch):
    """Compressed ticks are so small that Spark would merge them into a few partitions."""

    class Seen(Exception):
        pass

    def look(injected, nodes, edges):
        raise Seen(injected.rdd.getNumPartitions(), injected.count())

    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr(detection, "all_anomalies", look)
    with pytest.raises(Seen) as seen:
        injection.fault_injection_benchmark(spark, sf0001)
    partitions, ticks = seen.value.args
    assert partitions >= ticks / 100
    assert spark.conf.get(name) == before
