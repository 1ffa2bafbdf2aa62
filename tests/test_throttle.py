import os
from datetime import datetime, timedelta

import pandas as pd
import pytest

from fleetlens.operators import throttle as TH
from fleetlens.plans import monitoring as P
from tests.conftest import data_root


def _greedy(pdf, gap_us=200_000):
    pdf = pdf.drop_duplicates(["topic", "partition", "offset"])
    pdf = pdf.assign(us=(pdf.broker_ts - pd.Timestamp("1970-01-01")) // pd.Timedelta(microseconds=1))
    kept = []
    for topic, g in pdf.sort_values(["topic", "us", "partition", "offset"]).groupby("topic"):
        last = None
        for r in g.itertuples(index=False):
            if last is None or r.us >= last + gap_us:
                kept.append((r.topic, r.partition, r.offset))
                last = r.us
    return sorted(kept)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_matches_plain_replay(spark, sf):
    d = os.path.join(data_root(), sf)
    recs = pd.read_parquet(f"{d}/topic_records.parquet", columns=["topic", "partition", "offset", "broker_ts"])
    recs["broker_ts"] = recs["broker_ts"].dt.tz_localize(None) if recs["broker_ts"].dt.tz is not None else recs["broker_ts"]
    got = sorted((r.topic, r.partition, r.offset) for r in P.throttle_messages(spark, d).collect())
    assert got == _greedy(recs)


def test_chains_cross_chunk_edges(spark):
    # made-up records every 70 ms across several short chunks, with equal-time pairs
    base = datetime(2026, 1, 1)
    rows = []
    for i in range(400):
        rows.append(("t", 0, i, base + timedelta(milliseconds=70 * i)))
        if i % 9 == 0:
            rows.append(("t", 1, i, base + timedelta(milliseconds=70 * i)))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, broker_ts timestamp")
    got = sorted((r.topic, r.partition, r.offset) for r in TH.throttle_messages(df, chunk_us=1_000_000).collect())
    want = _greedy(pd.DataFrame(rows, columns=["topic", "partition", "offset", "broker_ts"]))
    assert got == want
