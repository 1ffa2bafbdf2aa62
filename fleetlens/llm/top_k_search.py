"""Exact top-k inner products by MaxScore.

Vectors of whole numbers are a kind of document: every dimension is a term, its components the
postings. Shifting each dimension to start at zero makes all contributions count upwards, so
the largest one bounds what a term can still add. For each query the terms whose bounds
together can't lift a vector past the current k-th score are non-essential: the essential
terms are summed for every vector, the others looked up only where the score is still in
reach. Vectors lie in shards, each searched on its own, and the shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS, BLOCK_QUERIES = 8192, 512
#: Terms looked up between two looks at the bounds.
STEP_TERMS = 8
KINDS = ("<i1", "<i2", "<i4", "<i8")
#: Doubles hold whole numbers up to here, and multiply matrices much faster than integers do.
EXACT_IN_DOUBLES = 1 << 53


def scaled(vector: Column, factor: int = 256) -> Column:
    """Whole-number components floor(factor * x); null if any is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long"))
    return F.when(F.coalesce(finite, F.lit(False)), whole)


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Gather (id, vector) into rows of about ``size`` vectors of equal length: (length, ids, kind,
    matrix), ``kind`` being the narrowest type of whole numbers that holds the matrix."""
    schema = "length long, ids binary, kind string, matrix binary"

    def run(batches):
        held: dict[int, tuple[list[int], list[bytes]]] = {}

        def block(length: int):
            ids, rows = held.pop(length)
            matrix = np.frombuffer(b"".join(rows), "<i8")
            fits = (k for k in KINDS if np.iinfo(k).min <= matrix.min() and matrix.max() <= np.iinfo(k).max)
            kind = next(fits)
            return pa.RecordBatch.from_pydict(
                {"length": [length], "ids": [np.array(ids, "<i8").tobytes()], "kind": [kind], "matrix": [matrix.astype(kind).tobytes()]}
            )

        for batch in batches:
            for key, vector in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist()):
                ids, rows = held.setdefault(len(vector), ([], []))
                ids.append(key)
                rows.append(np.array(vector, "<i8").tobytes())
                if len(ids) == size:
                    yield block(len(vector))
        for length in list(held):
            yield block(length)

    return vectors.mapInArrow(run, schema)


def search_shard(ids: np.ndarray, shard: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """(query_id, id, score) of each query's best k vectors in one shard, itself left out."""
    # four times the largest product bounds every sum below, shifted ones included
    if 4.0 * np.abs(queries.astype(float)).sum(axis=1).max() * np.abs(shard.astype(float)).max() < EXACT_IN_DOUBLES:
        shard, queries = shard.astype(float), queries.astype(float)
    low, high = shard.min(axis=0), shard.max(axis=0)
    first = min(len(ids), max(16 * k, 64))
    for query_id, query in zip(query_ids, queries):
        # contributions from zero upwards: q * (x - low) for positive q, q * (x - high) for negative
        origin = np.where(query >= 0, low, high)
        base = int(query @ origin)
        bounds = np.abs(query) * (high - low)
        terms = np.argsort(-bounds, kind="stable")
        still = np.concatenate([np.cumsum(bounds[terms][::-1])[::-1], [0]])
        others = np.flatnonzero(ids != query_id)
        # the first few vectors, in full, give a score to beat
        sample = shard[others[:first]] @ query
        bar = int(np.partition(sample, -k)[-k]) if len(sample) >= k else -(1 << 62)
        # a bar that zero contributions reach leaves no term out
        essential = min(len(terms), max(1, int(np.searchsorted(-still, base - bar, side="right"))))
        at = others
        terms_now = terms[:essential]
        scores = base + (shard[at][:, terms_now] - origin[terms_now]) @ query[terms_now]
        done = essential
        while True:
            reach = scores + still[done] >= bar
            at, scores = at[reach], scores[reach]
            if done == len(terms):
                break
            more = terms[done : done + STEP_TERMS]
            scores = scores + (shard[np.ix_(at, more)] - origin[more]) @ query[more]
            done += len(more)
            if len(scores) > k:  # contributions only add up, so these scores are reached for sure
                bar = max(bar, int(np.partition(scores, -k)[-k]))
        best = np.lexsort((ids[at], -scores))[:k]
        yield query_id, ids[at[best]], scores[best].astype("<i8")


def top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with the candidates.

    Both tables have (id, vector), vectors being arrays of long; rows with a null id or vector
    take no part, and vectors of other lengths than the query's don't match it. Returns
    query_id, rank (from 1), id and score; ties go to the smaller id. A candidate with the
    query's own id is left out. Rows that repeat both id and vector count once; they go before
    the search, where they would take the places of others.

    Shards of candidates are dealt over as many slots as the session has shuffle partitions, and
    blocks of queries are copied to every slot, so all tasks share the search. Each meeting of a
    block and a shard returns ``k`` rows a query, and those are merged per query.
    """
    slots = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    usable = "id is not null and vector is not null and size(vector) > 0"
    shards = blocks(candidates.where(usable).select("id", "vector").distinct(), SHARD_VECTORS)
    shards = shards.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    asked = blocks(queries.where(usable).select("id", "vector").distinct(), BLOCK_QUERIES).select(
        "length", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"),
        F.col("ids").alias("query_ids"), F.col("kind").alias("query_kind"), F.col("matrix").alias("queries"),
    )
    # a stated number of partitions, or Spark would merge these few rows with much work into one task
    shards, asked = (df.repartition(slots, "length", "slot") for df in (shards, asked))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], "<i8") for c in ("ids", "query_ids"))
                shard, questions = (
                    np.frombuffer(row[c], row[kind]).astype("<i8").reshape(-1, row["length"])
                    for c, kind in (("matrix", "kind"), ("queries", "query_kind"))
                )
                found = list(search_shard(ids, shard, query_ids, questions, k))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                        pa.array(np.concatenate([f[1] for f in found]), pa.int64()),
                        pa.array(np.concatenate([f[2] for f in found]), pa.int64()),
                    ],
                    ["query_id", "id", "score"],
                )

    best = shards.join(asked, ["length", "slot"]).mapInArrow(run, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
