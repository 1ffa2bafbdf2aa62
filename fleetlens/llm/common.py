"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 8_000_000


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def extended(df: DataFrame, **columns: T.DataType) -> T.StructType:
    """The schema of ``df`` with more columns at the end."""
    return T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in columns.items())])


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` in each piece.

    A batch has a bounded number of rows, not bytes; a run of very long texts would otherwise
    be unpacked into Python objects all at once. A single longer text is its own piece.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes.astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def component_ids(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, component) per linked node,
    ``component`` being the smallest node reachable.

    Every node points at a smaller one and links are rewritten between the nodes pointed at
    (alternating large-star and small-star steps), so the number of rounds grows with the
    logarithm of a component's size and no step gathers a component into one task. Self
    links, repeated links and null ends are ignored.
    """
    edges = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # large star: each node hands its larger neighbours to the smallest node it knows
        large = (
            both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        # small star: each node's smaller neighbours, and itself, join the smallest of them
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(low, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
        before = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        after = small.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        edges = small
        if before == after:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
