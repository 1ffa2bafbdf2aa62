"""Near-duplicate groups: documents whose sets of word shingles overlap by 80 % or more.

Shingles are hashed into groups, and a document is the point of its group counts. Two sets
can't share more than the sum of the smaller counts, which needs no look at the sets; an
R-tree over points applies the same bound to whole nodes at once, by their largest counts.

Rectangles of counts alone can't divide a large corpus among tasks: unrelated texts of like
length have nearly the same counts, so every node would meet every other. The root of the
tree is therefore a set of cells: each document enters ``CELLS`` of them, each named by the
smallest of its shingle hashes in three orders. Documents at the threshold miss each other in
all cells with a chance of 5 in 10 billion.

The first search takes the first few cells only. There the tree gives every centre, a document
that no earlier centre reached, all others within the bound, so a group of a thousand copies is a
thousand pairs and not half a million. Then only cells that still hold several groups are
searched, large ones in parts of bounded size: two groups are first tried on their most similar
members, and only if those don't link, more of them follow in the next round. All pairs are
verified on the whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.session import session_settings
from fleetlens.llm.common import component_ids, slices
from fleetlens.llm.shingles import mixed, shingle_sets

GROUPS = 256
CELLS, ORDERS_A_CELL = 30, 3
LEAF = 32
#: Text taken apart at a time; its hashes and their sums take ten times as much.
SLICE_BYTES = 2_000_000
#: Cells of the first search.
FIRST_CELLS = 3
#: Members (about) of a block; a cell with more is searched as pairs of blocks.
BLOCK_MEMBERS = 1024
#: Pairs (about) whose common document travels with them once.
HUB_PAIRS = 512
#: By how much the pairs tried for two groups grow from round to round.
MORE_PAIRS = 64
_ORDERS = np.random.default_rng(11).integers(1, 1 << 62, CELLS * ORDERS_A_CELL, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def cells_of(sets: list[np.ndarray]) -> np.ndarray:
    """The names of the cells of each non-empty set, one row a set."""
    hashes = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    names = np.zeros((len(sets), CELLS), np.uint64)
    for i, order in enumerate(_ORDERS):
        cell = i // ORDERS_A_CELL
        names[:, cell] = mixed(names[:, cell] + np.minimum.reduceat(hashes * order, starts) + np.uint64(cell + 1))
    return names.view(np.int64)


def profiles(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): n_shingles, a digest of its set, group counts and cells."""
    schema = "doc_id long, n_shingles long, digest binary, counts binary, cells array<bigint>"

    def run(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(batch.column("text"))
            full = [s for s in sets if len(s)]
            names = iter(cells_of(full).tolist() if full else ())
            counts = [np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=GROUPS).astype("<i4") for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([c.tobytes() for c in counts], pa.binary()),
                    pa.array([next(names) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "counts", "cells"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def verified(spark: SparkSession, pairs: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The ``pairs`` (a, b) of doc_ids whose whole sets link: 100 * shared >= 80 * joint size.

    The pairs are written under ``folder`` first: Spark then knows how few they are, and only texts
    that some pair names leave the task that reads them. A text in many pairs is sent once for
    about ``HUB_PAIRS`` of them.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / HUB_PAIRS).alias("n"))
    share = F.pmod(F.xxhash64("b"), F.col("n")).alias("share")
    pairs.join(sizes, "a").select("a", "b", share).write.parquet(folder)
    pairs = spark.read.parquet(folder)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hubs = pairs.select("a", "share", F.lit(None).cast("long").alias("b"), F.col("a").alias("doc_id")).distinct()
    sent = hubs.unionByName(pairs.withColumn("doc_id", F.col("b"))).join(texts, "doc_id").select("a", "share", "b", "text")

    def run(batches):
        hub, known = None, []
        for batch in slices(batches, "text", SLICE_BYTES):
            coded = pc.fill_null(batch.column("text"), "").dictionary_encode()
            once = shingle_sets(coded.dictionary)
            linked = []
            columns = (batch.column(c).to_pylist() for c in ("a", "share", "b"))
            for a, part, b, text in zip(*columns, coded.indices.to_pylist()):
                here = once[text]
                if b is None:  # the common document; rows that share its id follow each other
                    hub, known = (a, part), [*known, here] if hub == (a, part) else [here]
                    linked.append(False)
                else:
                    linked.append(any(links(here, other) for other in known))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def links(x: np.ndarray, y: np.ndarray) -> bool:
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return shared > 0 and 100 * shared >= 80 * (len(x) + len(y) - shared)

    together = sent.repartition("a", "share").sortWithinPartitions("a", "share", F.asc_nulls_first("b"))
    return together.mapInArrow(run, "a long, b long").distinct()


def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``part``, regrouped so that no part is divided."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        part = table.column("part").to_numpy()
        last = int(np.searchsorted(part, part[-1])) if len(part) else 0
        rest = table.slice(last)  # the last part may go on in the next batch
        if last:
            yield table.slice(0, last)
    if rest is not None and rest.num_rows:
        yield rest


def points_of(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("counts").to_pylist()), "<i4").reshape(-1, GROUPS)


def cuts_of(part: np.ndarray) -> list[int]:
    return [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]


class PointTree:
    """An R-tree of two levels over points, packed in order of size."""

    def __init__(self, sizes: np.ndarray, counts: np.ndarray):
        self.sizes, self.counts = sizes, counts
        order = np.argsort(sizes, kind="stable")
        self.leaves = [order[i : i + LEAF] for i in range(0, len(order), LEAF)]
        self.corners = np.array([counts[leaf].max(axis=0) for leaf in self.leaves])
        self.smallest = np.array([sizes[leaf[0]] for leaf in self.leaves])
        self.largest = np.array([sizes[leaf[-1]] for leaf in self.leaves])

    def near(self, point: int) -> np.ndarray:
        """All points that may link with ``point``, itself included."""
        size, count = self.sizes[point], self.counts[point]
        reach = 9 * np.minimum(self.corners, count).sum(axis=1) >= 4 * (self.smallest + size)
        reach &= (4 * self.smallest <= 5 * size) & (4 * size <= 5 * self.largest)
        inside = np.concatenate([self.leaves[i] for i in np.flatnonzero(reach)])
        shared = np.minimum(self.counts[inside], count).sum(axis=1)
        return inside[9 * shared >= 4 * (self.sizes[inside] + size)]


def pairs_with_centres(members: DataFrame) -> DataFrame:
    """Pairs (a, b) among ``members`` (part, doc_id, n_shingles, counts), a being a centre.

    The smallest doc_id of a part is its first centre; the next is the smallest that no centre
    reached so far.
    """

    def run(batches):
        for table in whole_parts(batches):
            ids, sizes, counts = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy(), points_of(table)
            a, b = [], []
            cuts = cuts_of(table.column("part").to_numpy())
            for start, end in zip(cuts, cuts[1:]):
                tree = PointTree(sizes[start:end], counts[start:end])
                free = np.ones(end - start, bool)
                for centre in np.argsort(ids[start:end], kind="stable"):
                    if free[centre]:
                        near = tree.near(centre)
                        near = near[free[near] & (near != centre)]
                        free[near] = free[centre] = False
                        a.append(np.full(len(near), ids[start + centre]))
                        b.append(ids[start + near])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], ["a", "b"])

    in_parts = members.select("part", "doc_id", "n_shingles", "counts").repartition("part").sortWithinPartitions("part")
    return in_parts.mapInArrow(run, "a long, b long").distinct()


def tree_pairs(sizes: np.ndarray, groups: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Places of the points that may link across ``groups``, by an R-tree packed in order of size,
    and what part of their sizes they may share.

    A shared part of 80 % of the joint set is 4/9 of the two sizes together.
    """
    tree = PointTree(sizes, counts)
    leaves, corners, smallest = tree.leaves, tree.corners, tree.smallest
    for i, leaf in enumerate(leaves):
        reach = 9 * np.minimum(corners[i], corners[i:]).sum(axis=1) >= 4 * (smallest[i] + smallest[i:])
        reach &= 4 * smallest[i:] <= 5 * sizes[leaf[-1]]
        for j in np.flatnonzero(reach) + i:
            other = leaves[j]
            shared = np.minimum(counts[leaf][:, None], counts[other][None]).sum(axis=2)
            together = sizes[leaf][:, None] + sizes[other][None]
            may = 9 * shared >= 4 * together
            may &= groups[leaf][:, None] != groups[other][None]
            if i == j:
                may = np.triu(may)
            x, y = np.nonzero(may)
            if len(x):
                yield leaf[x], other[y], (shared / together)[x, y]


def parts_of_cells(members: DataFrame) -> DataFrame:
    """``members`` (cell, n_in_cell, doc_id, group, n_shingles) with the part and block they are searched in.

    A small cell is one part. A large one is cut into blocks of like size, groups that fill
    blocks apart from the rest, and every two blocks that may hold a link make a part; so a
    member may stand in several parts.
    """
    columns = ["part", "block", "cell", "doc_id", "group", "n_shingles"]
    small = members.where(F.col("n_in_cell") <= BLOCK_MEMBERS).withColumns({"part": F.col("cell"), "block": F.col("cell")})
    large = members.where(F.col("n_in_cell") > BLOCK_MEMBERS)
    if large.isEmpty():
        return small.select(columns)
    large = large.withColumn("band", F.floor(F.log(1.25, "n_shingles")))
    filling = large.groupBy("cell", "band", "group").agg(F.count("*").alias("n_alike")).where(F.col("n_alike") >= BLOCK_MEMBERS)
    large = large.join(filling, ["cell", "band", "group"], "left").withColumn("alone", F.col("n_alike").isNotNull())
    others = large.where("not alone").groupBy("cell", "band").agg(F.count("*").alias("n_others"))
    n_blocks = F.ceil(F.coalesce("n_alike", "n_others") / BLOCK_MEMBERS)
    only = F.when(F.col("alone"), F.col("group"))
    large = (
        large.join(others, ["cell", "band"], "left")
        .withColumn("only", only)
        .withColumn("block", F.xxhash64("cell", "band", "alone", "only", F.pmod(F.xxhash64("doc_id"), n_blocks)))
    )
    blocks = large.groupBy("cell", "block", "only").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    x, y = blocks.alias("x"), blocks.alias("y")
    may_link = "x.cell = y.cell and x.block <= y.block and 4 * x.low <= 5 * y.high and 4 * y.low <= 5 * x.high"
    pairs = x.join(y, F.expr(f"{may_link} and coalesce(x.only != y.only, true)"))
    parts = pairs.select(
        F.xxhash64("x.block", "y.block").alias("part"), F.explode(F.array_distinct(F.array("x.block", "y.block"))).alias("block")
    )
    return small.select(columns).unionByName(large.join(parts, "block").select(columns))


def pairs_across_groups(members: DataFrame, most: int) -> DataFrame:
    """Pairs (a, b) to verify among ``members`` (part, block, cell, doc_id, group, n_shingles, counts, cells).

    A part gives two groups' ``most`` similar pairs at most; where it holds more, ``unfinished``
    names its cell. A pair that shares several cells comes from the first of them alone.
    """

    def run(batches):
        for table in whole_parts(batches):
            yield from pairs_of(table)

    def pairs_of(table: pa.Table) -> Iterator[pa.RecordBatch]:
        names = ("part", "block", "cell", "doc_id", "group", "n_shingles")
        part, block, cell, ids, groups, sizes = (table.column(c).to_numpy() for c in names)
        counts = points_of(table)
        cells = pc.list_flatten(table.column("cells")).to_numpy().reshape(-1, CELLS)
        cuts = cuts_of(part)
        for start, end in zip(cuts, cuts[1:]):
            here = slice(start, end)
            two_blocks = (block[here] != block[start]).any()
            found = []
            for x, y, alike in tree_pairs(sizes[here], groups[here], counts[here]):
                x, y = x + start, y + start
                first = (cells[x] == cells[y]).argmax(axis=1)
                own = cells[x, first] == cell[start]
                if two_blocks:  # pairs within a block have a part of their own
                    own &= block[x] != block[y]
                found.append((x[own], y[own], alike[own]))
            if not found:
                continue
            x, y, alike = map(np.concatenate, zip(*found))
            if not len(x):
                continue
            low, high = np.minimum(groups[x], groups[y]), np.maximum(groups[x], groups[y])
            order = np.lexsort((-alike, high, low))
            low, high = low[order], high[order]
            new = np.r_[True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])]
            rank = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
            chosen = order[rank < most]
            a, b = ids[x[chosen]], ids[y[chosen]]
            unfinished = pa.array([int(cell[start]) if len(chosen) < len(order) else None] * len(chosen), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), unfinished], ["a", "b", "unfinished"]
            )

    columns = ["part", "block", "cell", "doc_id", "group", "n_shingles", "counts", "cells"]
    in_parts = members.select(columns).repartition("part").sortWithinPartitions("part")
    return in_parts.mapInArrow(run, "a long, b long, unfinished long")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Per document (doc_id, text): n_shingles and component_id, the smallest doc_id reachable
    over links, itself included. Intermediate tables go under ``folder``.

    Documents without words or text have no shingles and link with nothing. Rows with a null
    doc_id get a null component. Rows that share a doc_id stand for one document: it links
    wherever one of its texts does.

    Every step that runs Python is done here, with batches as small as the slices it works on.
    Spark would collect up to 64 MB of texts a batch, held on both sides of the way to Python.
    """
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES}):
        return linked_groups(spark, docs, folder)


def linked_groups(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The steps of ``near_duplicate_groups``."""
    profiles(docs).write.parquet(f"{folder}/profiles")
    all_docs = spark.read.parquet(f"{folder}/profiles")
    # equal sets first: they need one comparison with the rest, not one each
    usable = all_docs.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = usable.join(classes.select(F.col("first_id").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")

    entered = firsts.select(F.posexplode("cells").alias("order", "cell"), "doc_id", "n_shingles")
    several = entered.groupBy("cell").agg(F.count("*").alias("n_in_cell"), F.min("doc_id").alias("leader")).where("n_in_cell > 1")
    entered.join(several, "cell").write.parquet(f"{folder}/cells")
    shared = spark.read.parquet(f"{folder}/cells")

    # a large cell is searched in parts, each with the cell's smallest doc_id as first centre
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_in_cell") / BLOCK_MEMBERS))
    parts = shared.where(F.col("order") < FIRST_CELLS).select(F.xxhash64("cell", block).alias("part"), "doc_id", "leader")
    parts = parts.select("part", F.explode(F.array("doc_id", "leader")).alias("doc_id")).distinct()
    stars = pairs_with_centres(parts.join(firsts.select("doc_id", "n_shingles", "counts"), "doc_id"))
    verified(spark, stars, docs, f"{folder}/pairs/step=1").write.parquet(f"{folder}/links/step=1")
    groups = component_ids(spark.read.parquet(f"{folder}/links/step=1"))
    step, most = 1, 1
    while shared is not None:
        step += 1
        of_doc = groups.withColumnRenamed("node", "doc_id")
        members = shared.select("cell", "n_in_cell", "doc_id", "n_shingles").join(of_doc, "doc_id", "left")
        members = members.select("cell", "n_in_cell", "doc_id", F.coalesce("component", "doc_id").alias("group"), "n_shingles")
        mixed = members.groupBy("cell").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
        members = members.join(mixed.select("cell"), "cell", "left_semi")
        members.write.parquet(f"{folder}/members/step={step}")
        members = parts_of_cells(spark.read.parquet(f"{folder}/members/step={step}"))
        pairs = pairs_across_groups(members.join(firsts.select("doc_id", "counts", "cells"), "doc_id"), most)
        pairs.write.parquet(f"{folder}/found/step={step}")
        pairs = spark.read.parquet(f"{folder}/found/step={step}")
        linked = verified(spark, pairs.select("a", "b").distinct(), docs, f"{folder}/pairs/step={step}")
        linked.write.parquet(f"{folder}/links/step={step}")
        linked = spark.read.parquet(f"{folder}/links/step={step}")
        if not linked.isEmpty():  # the groups so far stand for the links that made them
            groups = component_ids(groups.toDF("a", "b").unionByName(linked))
        unfinished = pairs.where("unfinished is not null").select(F.col("unfinished").alias("cell")).distinct()
        shared = None if unfinished.isEmpty() else shared.join(unfinished, "cell", "left_semi")
        most *= MORE_PAIRS
    groups = groups.withColumnRenamed("node", "first_id")

    to_group = classes.join(groups, "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id")
    )
    of_text = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("digest"))
    return (
        all_docs.select("doc_id", "n_shingles", of_text.alias("digest"))
        .join(to_group, "digest", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    )
