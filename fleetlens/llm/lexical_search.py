"""Ranked word search over whole texts with hashed max-sketches.

A word's impact in a document depends on how often it stands there and on the document's length,
not on the query. Each document's impacts are folded into a short row of numbers, the sketch: a
hash sends every word to a coordinate, which keeps the largest impact that falls on it. A query's
weights over the same coordinates then give, by one matrix product for a whole block of queries
and documents, sums that no score can exceed. Documents are scored exactly in the order of these
bounds until the next bound lies below the k-th best score.

Every task goes through its documents once, carries each query's k best along, and returns only
those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import slices
from fleetlens.llm.words import word_hashes, words_of

COORDINATES = 2048
#: Characters (about) of the queries that travel to every task together.
QUERY_CHARS = 4_000_000
#: Documents scored exactly between two looks at the bounds.
STEP_DOCS = 32


@dataclass(frozen=True)
class Queries:
    """A block of queries: query i asks for the words terms[i] of ``vocabulary``, counts[i] times."""

    items: list[int]
    vocabulary: pa.Array
    terms: list[np.ndarray]
    counts: list[np.ndarray]


@dataclass(frozen=True)
class Corpus:
    """Documents with words, all their words, and how many documents hold each word asked for."""

    n_docs: int
    n_words: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * n + 1))) for n in self.holding.tolist()], float)


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """``items`` (item_id, text) in blocks of about ``QUERY_CHARS`` characters."""
    items = items.where("item_id is not null").select("item_id", "text").distinct()
    n_blocks = (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // QUERY_CHARS + 1
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        words = words_of(pa.array([r["text"] for r in rows], pa.string()))
        asked = [np.unique(words.codes[a:b], return_counts=True) for a, b in zip(words.starts, words.starts[1:])]
        yield Queries([r["item_id"] for r in rows], words.distinct, [a[0] for a in asked], [a[1] for a in asked])


def statistics(docs: DataFrame, vocabulary: pa.Array) -> Corpus:
    """Counts over all ``docs``; only totals and one number per word of ``vocabulary`` are collected."""

    def run(batches):
        holding = np.zeros(len(vocabulary) + 2, np.int64)  # the last two: documents, words
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            known = pc.fill_null(pc.index_in(words.distinct, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
            sizes = np.diff(words.starts)
            pairs = np.repeat(np.arange(len(sizes)), sizes) * len(holding) + known[words.codes]
            pairs = np.unique(pairs[known[words.codes] >= 0])
            holding += np.bincount(pairs % len(holding), minlength=len(holding))
            holding[-2:] += (sizes > 0).sum(), len(words.codes)
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(holding[seen])], ["term", "n"])

    total = np.zeros(len(vocabulary) + 2, np.int64)
    for row in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row["term"]] = row["n"]
    return Corpus(int(total[-2]), int(total[-1]), total[:-2])


class Slice:
    """Documents taken apart: how often each word stands in each of them, and their sketches."""

    def __init__(self, texts: pa.Array, corpus: Corpus):
        words = words_of(texts)
        self.distinct = words.distinct
        sizes = np.diff(words.starts)
        pairs = np.repeat(np.arange(len(sizes)), sizes) * max(1, len(words.distinct)) + words.codes
        self.pairs, often = np.unique(pairs, return_counts=True)
        of_doc, word = self.pairs // max(1, len(words.distinct)), self.pairs % max(1, len(words.distinct))
        length = np.array([25 + 75 * n * corpus.n_docs // max(1, corpus.n_words) for n in sizes.tolist()], np.int64)
        self.impacts = (10**9 * often) // (1000 * often + 8 * length[of_doc])
        self.sketches = np.zeros((len(sizes), COORDINATES))
        np.maximum.at(self.sketches, (of_doc, coordinates(words.distinct)[word]), self.impacts)

    def scores(self, docs: np.ndarray, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs`` for the weighted ``words``."""
        keys = docs[:, None] * len(self.distinct) + words
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return (np.where(self.pairs[at] == keys, self.impacts[at], 0) * weights).sum(axis=1)


def coordinates(words: pa.Array) -> np.ndarray:
    return (word_hashes(words)[:, 0] % np.uint64(COORDINATES)).astype(np.int64)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0 with their ids, the smaller id first among equals."""
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def search_block(docs: DataFrame, queries: Queries, corpus: Corpus, k: int) -> DataFrame:
    """Each task's ``k`` best documents of every query: query, item_id, doc_id, score."""
    weights = corpus.weights().astype(np.int64)
    asked = [weights[terms] * counts for terms, counts in zip(queries.terms, queries.counts)]

    def run(batches):
        at = coordinates(queries.vocabulary)
        by_coordinate = np.zeros((COORDINATES, len(queries.items)))
        for i, (terms, weight) in enumerate(zip(queries.terms, asked)):
            np.add.at(by_coordinate[:, i], at[terms], weight)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.items]
        bar = np.ones(len(best))  # a score below it can't enter
        for batch in slices(batches, "text"):
            docs = Slice(batch.column("text"), corpus)
            if not len(docs.distinct):
                continue
            ids = batch.column("doc_id").to_numpy()
            bounds = docs.sketches @ by_coordinate
            here = pc.fill_null(pc.index_in(queries.vocabulary, value_set=docs.distinct), -1).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero((bounds >= bar).any(axis=0)):
                found = here[queries.terms[i]] >= 0
                terms, weight = here[queries.terms[i]][found], asked[i][found]
                reach = np.flatnonzero(bounds[:, i] >= bar[i])
                reach = reach[np.argsort(-bounds[reach, i], kind="stable")]
                for start in range(0, len(reach), STEP_DOCS):
                    step = reach[start : start + STEP_DOCS]
                    if bounds[step[0], i] < bar[i]:
                        break
                    scores = np.concatenate([best[i][0], docs.scores(step, terms, weight)])
                    best[i] = best_of(scores, np.concatenate([best[i][1], ids[step]]), k)
                    if len(best[i][0]) == k:
                        bar[i] = max(1, best[i][0][-1])
        sizes = [len(b[0]) for b in best]
        columns = [np.repeat(np.arange(len(best)), sizes), np.repeat(np.array(queries.items, np.int64), sizes)]
        columns += [np.concatenate([b[side] for b in best] or [np.zeros(0, np.int64)]) for side in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "item_id", "doc_id", "score"])

    return docs.mapInArrow(run, "query long, item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents that answer each item best: item_id, rank (from 1), doc_id, score.

    ``docs`` has (doc_id, text), ``items`` (item_id, text). A document's score sums, over the
    item's words with repeats, the word's rarity times its impact in the document; only scores
    above 0 count, and equal ones go by ascending doc_id. Rows with a null id take no part; a null
    text has no words. Each row of ``docs`` is a document of its own, repeats included; an item that
    is repeated exactly counts once. A very long text is taken apart on its own. Other columns of
    either table are ignored.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = None
    for number, queries in enumerate(query_blocks(items)):
        block = search_block(docs, queries, statistics(docs, queries.vocabulary), k).withColumn("block", F.lit(number))
        found = block if found is None else found.unionByName(block)
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
