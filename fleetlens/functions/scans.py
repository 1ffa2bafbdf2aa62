"""Ordered per-key computations that stay parallel when one key holds much of the data.

A window partitioned by robot alone puts each robot into one task, and one busy robot can
hold a large share of all ticks. These helpers split every key into time chunks:

* ``with_halo`` copies the last ``halo_ms`` of each chunk into the next one, so windows
  that look back at most ``halo_ms`` (range counts, previous-row gaps) can be partitioned
  by key *and* chunk. Only rows whose ``_own`` flag is true are results.
* ``keyed_running`` computes inclusive running sums and maxima in key order: a local
  window per (key, chunk), plus a carry from earlier chunks taken from a one-row-per-chunk
  summary. The summary is tiny, so even a hot key costs one small window there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_MS = 3_600_000  # one hour of event time per chunk


def chunk_of(ts: Column, chunk_ms: int) -> Column:
    return F.floor(ts / F.lit(chunk_ms)).cast("long")


def with_halo(df: DataFrame, ts_col: str, chunk_ms: int, halo_ms: int) -> DataFrame:
    """Add ``_chunk`` and ``_own``; rows near a chunk's end also appear in the next chunk."""
    if halo_ms > chunk_ms:
        raise ValueError("halo_ms must not exceed chunk_ms")
    c = chunk_of(F.col(ts_col), chunk_ms)
    near_end = F.col(ts_col) >= (c + 1) * F.lit(chunk_ms) - F.lit(halo_ms)
    return (
        df.withColumn("_home", c)
        .withColumn("_chunk", F.explode(F.when(near_end, F.array(c, c + 1)).otherwise(F.array(c))))
        .withColumn("_own", F.col("_chunk") == F.col("_home"))
        .drop("_home")
    )


def keyed_running(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    aggs: dict[str, tuple[str, Column]],
    chunk_ms: int = DEFAULT_CHUNK_MS,
    peers: bool = False,
) -> DataFrame:
    """Inclusive running aggregates per key in ``order_cols`` order.

    ``aggs`` maps an output name to (kind, expression) with kind 'sum' or 'max'. The first
    order column is the event time in ms that defines the chunks; the remaining ones break
    ties and must make the order total for sums to be well defined, unless ``peers`` is set:
    then rows equal in every order column all see the aggregate over all of them.
    """
    ts = order_cols[0]
    fn = {"sum": F.sum, "max": F.max}
    d = df.withColumn("_chunk", chunk_of(F.col(ts), chunk_ms))
    for name, (kind, expr) in aggs.items():
        d = d.withColumn(f"_v_{name}", expr)
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)
    if peers:
        local = local.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        local = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name, (kind, _) in aggs.items():
        d = d.withColumn(f"_loc_{name}", fn[kind](f"_v_{name}").over(local))

    summary = d.groupBy(*keys, "_chunk").agg(
        *[fn[kind](f"_v_{name}").alias(f"_tot_{name}") for name, (kind, _) in aggs.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_chunk").alias("_k_chunk"),
        *[fn[kind](f"_tot_{name}").over(earlier).alias(f"_carry_{name}") for name, (kind, _) in aggs.items()],
    )
    cond = [d[k].eqNullSafe(summary[f"_k_{k}"]) for k in keys] + [d["_chunk"] == summary["_k_chunk"]]
    joined = d.join(summary, on=cond, how="left")
    out = joined
    for name, (kind, _) in aggs.items():
        if kind == "sum":
            val = F.coalesce(F.col(f"_carry_{name}"), F.lit(0)) + F.col(f"_loc_{name}")
        else:
            val = F.greatest(F.col(f"_carry_{name}"), F.col(f"_loc_{name}"))
        out = out.withColumn(name, val)
    drop = ["_chunk", "_k_chunk"] + [f"_k_{k}" for k in keys]
    for name in aggs:
        drop += [f"_v_{name}", f"_loc_{name}", f"_carry_{name}"]
    return out.drop(*drop)


def keyed_previous(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    value: Column,
    name: str,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Add ``name``: ``value`` of the row before each row of its key in ``order_cols`` order
    (null for a key's first row), however far back in time that row lies.

    Within a chunk it is a plain ``lag``; a chunk's first row takes the last row of the
    nearest earlier non-empty chunk from a one-row-per-chunk summary.
    """
    d = df.withColumn("_chunk", chunk_of(F.col(order_cols[0]), chunk_ms)).withColumn("_pv", value)
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)
    d = d.withColumn("_lag", F.lag("_pv").over(local)).withColumn("_first", F.row_number().over(local) == 1)
    last = d.groupBy(*keys, "_chunk").agg(F.max_by("_pv", F.struct(*order_cols)).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk")
    summary = last.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_chunk").alias("_k_chunk"),
        F.lag("_last").over(earlier).alias("_carry"),
    )
    cond = [d[k].eqNullSafe(summary[f"_k_{k}"]) for k in keys] + [d["_chunk"] == summary["_k_chunk"]]
    out = d.join(summary, on=cond, how="left")
    out = out.withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
    return out.drop("_chunk", "_pv", "_lag", "_first", "_carry", "_k_chunk", *[f"_k_{k}" for k in keys])
