"""Exact greedy thinning of each topic's messages: keep a record when at least ``gap``
passed since the last kept one.

The rule is sequential along a topic, and one topic may hold a large share of all records,
so a topic is cut into time chunks (one minute by default) and solved in three steps:

1. Per (topic, chunk): the greedy chain inside a chunk depends on the previous chunks only
   through where it enters, and it can only enter at one of the records of the chunk's
   first ``gap`` (or its first record after that). For each such entry, the chunk reports
   where its chain ends. Chains from nearby entries merge fast, so only the entries whose
   end differs from the next one's are kept: a handful of rows per chunk.
2. Per topic: walk the chunk summaries in time order, carrying the last kept time, and pick
   each chunk's entry. This reads a few rows per chunk, not the records.
3. Per (topic, chunk): replay the chain from the chosen entry and emit the kept records.

Steps 1 and 3 are ``applyInPandas`` over one chunk of one topic with numpy pointer
arithmetic; step 2 runs over the per-chunk summary only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GAP_US = 200_000
CHUNK_US = 60_000_000

_SUMMARY = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("_chunk", T.LongType()),
        T.StructField("cand", T.LongType()),
        T.StructField("cand_us", T.LongType()),
        T.StructField("exit_us", T.LongType()),
    ]
)
_CHOICE = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("_chunk", T.LongType()), T.StructField("entry", T.LongType())]
)


def _next_index(t: np.ndarray, gap: int) -> np.ndarray:
    """For each record, the first later record at least ``gap`` after it (len(t) if none)."""
    return np.searchsorted(t, t + gap, side="left")


def _chain_end(nxt: np.ndarray) -> np.ndarray:
    """Index of the last record of the greedy chain starting at each record (pointer
    doubling, so the cost is n log n in numpy rather than a Python loop)."""
    n = len(nxt)
    p = np.where(nxt >= n, np.arange(n), nxt)
    for _ in range(int(np.ceil(np.log2(max(n, 2)))) + 1):
        p = p[p]
    return p


def _summaries(gap: int, chunk_us: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_us", "partition", "offset"])
        t = pdf["_us"].to_numpy(dtype=np.int64)
        start = int(pdf["_chunk"].iloc[0]) * chunk_us
        last = _chain_end(_next_index(t, gap))
        k = int(np.searchsorted(t, start + gap, side="left"))
        k = min(k, len(t) - 1)
        idx = np.arange(k + 1)
        exits = t[last[idx]]
        keep = np.append(exits[:-1] != exits[1:], True)
        return pd.DataFrame(
            {
                "topic": pdf["topic"].iloc[0],
                "_chunk": int(pdf["_chunk"].iloc[0]),
                "cand": idx[keep],
                "cand_us": t[idx[keep]],
                "exit_us": exits[keep],
            }
        )

    return run


def _choose(gap: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_chunk", "cand"])
        carry = None
        out = []
        for chunk, g in pdf.groupby("_chunk", sort=True):
            cand_us = g["cand_us"].to_numpy()
            if carry is None:
                pos = 0
            else:
                pos = int(np.searchsorted(cand_us, carry + gap, side="left"))
            if pos >= len(g):
                continue
            row = g.iloc[pos]
            # the chosen entry is the first record at or after the carry's threshold; the
            # summary kept the last candidate of each run of equal chain ends, so step 3
            # recomputes the exact first record from the threshold
            out.append((row["topic"], int(chunk), -1 if carry is None else int(carry + gap)))
            carry = int(row["exit_us"])
        return pd.DataFrame(out, columns=["topic", "_chunk", "entry"])

    return run


def _replay(gap: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_us", "partition", "offset"]).reset_index(drop=True)
        t = pdf["_us"].to_numpy(dtype=np.int64)
        threshold = int(pdf["entry"].iloc[0])
        i = 0 if threshold < 0 else int(np.searchsorted(t, threshold, side="left"))
        nxt = _next_index(t, gap)
        kept = []
        while i < len(t):
            kept.append(i)
            i = int(nxt[i])
        return pdf.iloc[kept][["topic", "partition", "offset", "broker_ts"]]

    return run


def throttle_messages(records: DataFrame, gap_us: int = GAP_US, chunk_us: int = CHUNK_US) -> DataFrame:
    """Per topic, records in (broker_ts, partition, offset) order, keeping the first and then
    each record at least ``gap_us`` after the last kept one."""
    r = (
        records.select("topic", "partition", "offset", "broker_ts")
        .dropDuplicates(["topic", "partition", "offset"])
        .withColumn("_us", F.unix_micros("broker_ts"))
        .withColumn("_chunk", F.floor(F.col("_us") / F.lit(chunk_us)).cast("long"))
    )
    summary = r.groupBy("topic", "_chunk").applyInPandas(_summaries(gap_us, chunk_us), _SUMMARY)
    choice = summary.groupBy("topic").applyInPandas(_choose(gap_us), _CHOICE)
    chosen = r.join(choice, ["topic", "_chunk"])
    out_schema = records.select("topic", "partition", "offset", "broker_ts").schema
    return chosen.groupBy("topic", "_chunk").applyInPandas(_replay(gap_us), out_schema)
