"""The tree of all openings that conversations share.

A node stands for a sequence of first turns; conversations that start with it are its members.
The turns of a conversation lie side by side in columns, and ``ROLLUP`` over these columns counts
all openings at once, ``grouping_id`` telling how many turns each has. Conversations longer than
``BLOCK_TURNS`` go on in further rows, keyed by the node that the block before ended in. That key
is the sum of one hash for every turn at its place, so it comes from a running sum and not from
working through the blocks one by one.

Sums over subtrees use that a node's smallest member is the smallest of every longer opening it
has: each conversation owns one unbroken end of its path. What it owns is summed once, upwards
along the path, and the total is handed to the openings further up.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.scans import keyed_running

BLOCK_TURNS = 8
WORD = r"[^\x20\x09-\x0D]+"
#: Turns, and conversation ids, that are put in order together.
ORDERED_TURNS, ORDERED_IDS = 1000, 512
ORDERED_CHARS = 200
TURNS = [f"t{i}" for i in range(1, BLOCK_TURNS + 1)]


def place_hash(turn: Column, depth: Column) -> Column:
    """About 100 bits for a turn at its depth; sums of them tell openings apart."""
    high, low = F.xxhash64(turn["a"], turn["b"], depth), F.xxhash64(depth, turn["b"], turn["a"])
    return high.cast("decimal(20,0)") * F.lit(1 << 36).cast("decimal(11,0)") + F.pmod(low, F.lit(1 << 36)).cast("decimal(11,0)")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, turn) with depth from 1 in the order of turn, null first; equal ones go by
    role and the first ``ORDERED_CHARS`` characters of text, then by a hash.

    ``turn`` holds two hashes of role and text, and the number of words. Null roles and texts count
    as empty; rows without conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")
    )
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("at"),
        role.alias("role"), F.substring(text, 1, ORDERED_CHARS).alias("start"), turn.alias("turn"),
    )
    order = ["at", "role", "start", "turn"]
    numbered = keyed_running(rows, ["conv_id"], order, {"depth": ("sum", F.lit(1))}, ORDERED_TURNS)
    return numbered.select("conv_id", "depth", "turn")


def tree(spark: SparkSession, turns: DataFrame, conv_ids: DataFrame, folder: str) -> DataFrame:
    """One row per opening of ``turns`` (conv_id, depth from 1, turn), the empty one included.

    ``conv_ids`` (conv_id) names all conversations, those without turns too. Returns conv_id (the
    smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (what
    storing shared turns once saves, in words, over the subtree) and ends_sha256 (a digest of the
    members that end here, in ascending order). Intermediate tables go under ``folder``.
    """
    place = F.pmod(F.col("depth") - 1, F.lit(BLOCK_TURNS)) + 1
    first = conv_ids.select("conv_id", F.lit(1).cast("long").alias("depth"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"))
    blocks = (
        turns.select("conv_id", F.col("depth").cast("long"), "turn")
        .unionByName(first)  # so that a conversation without turns has a row as well
        .groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block"))
        .agg(
            *[F.max(F.when(place == i, F.col("turn"))).alias(name) for i, name in enumerate(TURNS, 1)],
            F.coalesce(F.sum(F.when(F.col("turn").isNotNull(), place_hash(F.col("turn"), F.col("depth")))), F.lit(0)).cast("decimal(38,0)").alias("own"),
        )
    )
    blocks = keyed_running(blocks, ["conv_id"], ["block"], {"sum": ("sum", F.col("own"))}, ORDERED_TURNS)
    blocks = blocks.withColumn("key", (F.col("sum") - F.col("own")).cast("decimal(38,0)")).drop("sum", "own")
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    # the key of every opening within a block, from that of the block on
    keys = [F.col("key")]
    for i, name in enumerate(TURNS, 1):
        here = place_hash(F.col(name), F.col("block") * BLOCK_TURNS + i)
        keys.append((keys[-1] + F.when(F.col(name).isNotNull(), here)).cast("decimal(38,0)"))
    keys = F.array(*keys)

    counted = spark.sql(
        f"""SELECT block, key, {', '.join(TURNS)}, {BLOCK_TURNS} - bit_count(grouping_id()) AS level,
                   count(*) AS n_convs, min(conv_id) AS conv_id
            FROM {{blocks}} GROUP BY block, key, ROLLUP ({', '.join(TURNS)})""",
        blocks=blocks,
    )
    level = F.col("level")
    last = F.get(F.array(*TURNS), level - 1)
    # a level without a turn holds conversations that ended before; an empty level repeats the block before
    real = F.when(level == 0, F.col("block") == 0).otherwise(last.isNotNull())
    nodes = counted.where(real).select(
        "conv_id", (F.col("block") * BLOCK_TURNS + level).alias("depth"), "n_convs",
        F.when(level > 0, (F.col("n_convs") - 1) * last["words"]).otherwise(0).alias("saved"),
        F.get(keys, level).alias("node"), F.when(level > 0, F.get(keys, level - 1)).alias("parent"),
    )
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = nodes.join(children, "node", "left").join(parents, "parent", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    joined = keyed_running(
        joined.withColumn("up", -F.col("depth")), ["conv_id"], ["up"],
        {"saved_tokens": ("sum", F.col("saved")), "n_leaves": ("sum", (F.col("n_children") == 0).cast("long"))}, ORDERED_TURNS,
    ).drop("up", "saved")
    joined.write.parquet(f"{folder}/owned")
    joined = spark.read.parquet(f"{folder}/owned")

    # what a conversation owns counts for every opening above the part of the path that it owns
    owners = joined.where("parent_conv_id != conv_id").select("conv_id", F.col("depth").alias("top"), "saved_tokens", "n_leaves")
    steps = F.posexplode(keys).alias("level", "node")
    above = (
        blocks.join(owners, "conv_id")
        .where(F.col("block") * BLOCK_TURNS < F.col("top"))
        .select("block", "top", "saved_tokens", "n_leaves", steps)
        .where("node is not null and (level > 0 or block = 0)")
        .where(F.col("block") * BLOCK_TURNS + F.col("level") < F.col("top"))
        .groupBy("node")
        .agg(F.sum("saved_tokens").alias("more_saved"), F.sum("n_leaves").alias("more_leaves"))
    )
    out = joined.join(above, "node", "left").join(ends(blocks, keys), "node", "left")
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def ends(blocks: DataFrame, keys: Column) -> DataFrame:
    """(node, ends_sha256) of the openings that are whole conversations.

    Ids are joined to text by ranges of bounded width, so a conversation held a million times is a
    few thousand rows for the task that digests them in order.
    """
    full = F.get(keys, F.size(F.array_compact(F.array(*TURNS))))
    whole = blocks.select("conv_id", "block", full.alias("node")).groupBy("conv_id").agg(F.max_by("node", "block").alias("node"))
    parts = whole.groupBy("node", F.floor(F.col("conv_id") / ORDERED_IDS).alias("part")).agg(
        F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))).alias("ids")
    )

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done: list[tuple] = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield rows(done)
        if node is not None:
            yield rows([(node, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.decimal128(38, 0)), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"]
        )

    in_order = parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
    return in_order.mapInArrow(run, "node decimal(38,0), ends_sha256 string")
