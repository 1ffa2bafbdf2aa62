"""Text quality from compression.

Two zstandard dictionaries hold excerpts of good and of bad labelled texts. A text resembles
the kind whose dictionary compresses it further, so the difference of the two compressed
sizes, over the text's length, tells them apart. Texts are compressed in blocks, so that a
dictionary counts to the very end of a long one, and twice: as they are, and with letters and
digits replaced by their kind, which compares layout and punctuation whatever the language.
A logistic curve fitted on other labelled rows turns the differences, next to the compressed
size itself (repetition), into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.common import extended, held_out, slices

BLOCK_BYTES = 1024
LEVEL = 3
#: Bounds of what is learned from: excerpts a dictionary, their characters, rows for the curve.
EXCERPTS, EXCERPT_CHARS, CURVE_ROWS = 256, 512, 6000

#: a for small and non-ASCII letters, A for capitals, 0 for digits
SHAPE = bytes(
    ord("a") if b >= 0x80 or chr(b).islower() else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b
    for b in range(256)
)


class SizeDifference:
    """Measures texts with a dictionary of good and one of bad excerpts."""

    def __init__(self, good: bytes, bad: bytes):
        import zstandard

        def compressor(content: bytes):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(
                LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False
            ).compress

        self._plain = compressor(good), compressor(bad)
        self._shape = compressor(good.translate(SHAPE)), compressor(bad.translate(SHAPE))

    def measure(self, text: str | None) -> tuple[float, float, float]:
        """Per byte: the difference as it is, the difference in shape, and the compressed size."""
        data = (text or "").encode()
        like_good = like_bad = shape_good = shape_bad = 0
        for at in range(0, len(data), BLOCK_BYTES):
            block = data[at : at + BLOCK_BYTES]
            like_good += len(self._plain[0](block))
            like_bad += len(self._plain[1](block))
            block = block.translate(SHAPE)
            shape_good += len(self._shape[0](block))
            shape_bad += len(self._shape[1](block))
        n = len(data) + 16  # a frame's own bytes would outweigh a text of a few
        return (like_bad - like_good) / n, (shape_bad - shape_good) / n, like_good / n


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]

    def probability(self, measures: np.ndarray) -> np.ndarray:
        z = (measures - np.array(self.centre)) / np.array(self.scale)
        return sigmoid(self.weights[0] + z @ np.array(self.weights[1:]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> tuple[np.ndarray, ...]:
    """Centre, scale and weights of a logistic regression, by Newton's method.

    Two made-up rows at the centre, one of each kind, keep it defined when all labels agree.
    """
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    a = np.c_[np.ones(len(x) + 2), np.vstack([(x - centre) / scale, np.zeros((2, x.shape[1]))])]
    y = np.concatenate([y, [0.0, 1.0]])
    ridge = penalty * len(a) * np.diag([0.0] + [1.0] * x.shape[1])
    w = np.zeros(a.shape[1])
    for _ in range(steps):
        p = sigmoid(a @ w)
        slope = a.T @ (y - p) - ridge @ w
        step = np.linalg.solve((a * (p * (1 - p) + 1e-6)[:, None]).T @ a + ridge, slope)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return centre, scale, w


def labelled_rows(labels: DataFrame) -> DataFrame:
    """A bounded choice of labelled rows, the same at every run: (doc_id, quality, use).

    Rows are taken in the order of a hash of their id; ``use`` is ``excerpt`` or ``curve``, and
    no row serves both. Rows held out, without id or with a quality other than 0 or 1 are not
    used; an id labelled several times counts once, as bad if any of its labels says so.
    Choosing reads the labels only, not the texts.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    usable = usable.groupBy("doc_id").agg(F.min(F.col("quality").cast("int")).alias("quality"))
    usable = usable.withColumn("_order", F.xxhash64("doc_id"))
    for_excerpts = F.col("_order").bitwiseAND(F.lit(1)) == 0
    parts = [
        usable.where(for_excerpts & (F.col("quality") == q)).orderBy("_order", "doc_id").limit(EXCERPTS) for q in (0, 1)
    ]
    curve = usable.where(~for_excerpts).orderBy("_order", "doc_id").limit(CURVE_ROWS)
    chosen = parts[0].union(parts[1]).withColumn("use", F.lit("excerpt")).union(curve.withColumn("use", F.lit("curve")))
    return chosen.drop("_order")


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    The driver gets at most 2 x ``EXCERPTS`` excerpts and ``CURVE_ROWS`` rows of measures, one
    for each chosen id however often it is repeated. If
    no label of one kind exists, its dictionary is empty and the curve follows the other kind.
    """
    chosen = docs.select("doc_id", "text").join(F.broadcast(labelled_rows(labels)), "doc_id")
    room = F.greatest(F.char_length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    excerpt = F.substring(F.col("text"), (F.pmod(F.xxhash64("doc_id", F.lit(1)), room) + 1).cast("int"), F.lit(EXCERPT_CHARS))
    excerpts = chosen.where("use = 'excerpt' and text is not null").groupBy("doc_id", "quality").agg(F.min(excerpt).alias("e"))
    rows = sorted(excerpts.collect(), key=lambda r: r["doc_id"])
    good, bad = (b"\n".join(r["e"].encode() for r in rows if r["quality"] == q) or b"\n" * 8 for q in (1, 0))

    def measures(batches):
        model = SizeDifference(good, bad)
        for batch in slices(batches, "text"):
            x = np.array([model.measure(t) for t in batch.column("text").to_pylist()])
            known = [batch.column("doc_id"), batch.column("quality")]
            yield pa.RecordBatch.from_arrays([*known, *map(pa.array, x.T)], ["doc_id", "quality", "a", "b", "c"])

    curve = chosen.where("use = 'curve'").select("doc_id", "quality", "text")
    measured = curve.mapInArrow(measures, extended(curve.drop("text"), a=T.DoubleType(), b=T.DoubleType(), c=T.DoubleType()))
    once = measured.groupBy("doc_id", "quality").agg(F.min(F.struct("a", "b", "c")).alias("m"))
    got = once.select("quality", "m.*").toPandas().sort_values(["a", "b", "c", "quality"])
    if got.empty:
        return QualityModel(good, bad, (0.0,) * 3, (1.0,) * 3, (0.0,) * 4)
    centre, scale, weights = fit_curve(got[["a", "b", "c"]].to_numpy(), got["quality"].to_numpy(float))
    return QualityModel(good, bad, *(tuple(map(float, x)) for x in (centre, scale, weights)))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is good.

    Only ``text`` is looked at. A null or empty text gets the score of an empty one; repeated
    rows get equal scores. A column named ``score`` is replaced.
    """
    docs = docs.drop("score")

    def run(batches):
        measure = SizeDifference(model.good, model.bad).measure
        for batch in slices(batches, "text"):
            x = np.array([measure(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.probability(x))], [*batch.schema.names, "score"]
            )

    return docs.mapInArrow(run, extended(docs, score=T.DoubleType()))
