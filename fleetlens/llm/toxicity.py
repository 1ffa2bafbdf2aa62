"""Toxic texts found by a small convolutional network.

A word is the sum of hashed embeddings: its own and those of its first few bytes, so that other
endings of a known word are known too. Filters one, two and three words wide slide over the
whole text, and each passes on its largest response, so one insult counts the same in a short
text and in a long one. The network is trained in numpy on a bounded choice of labelled rows.

How sure a response must be differs between languages. Rows kept from the training give each
language its own threshold on the network's output; scores are shifted so that ``BAR`` is the
threshold in every language. The language of a text is judged from its words alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.common import extended, slices
from fleetlens.llm.words import Words, word_hashes, words_of

#: A text scored at least this is taken for toxic.
BAR = 0.3
PREFIXES = (3, 4, 5, 6, 7, 8)
BUCKETS, DIMENSIONS = 1 << 18, 8
WIDTHS, FILTERS = (1, 2, 3), 4
LANGUAGE_BUCKETS = 1 << 13
#: Words looked at together when filters slide over a text.
BLOCK_WORDS = 200_000
SLICE_BYTES = 3_000_000


def set_apart(doc_id: Column) -> Column:
    """True for the quarter of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


@dataclass
class Network:
    """Weights; the last row of ``embeddings`` and place of ``languages`` stand for no word."""

    embeddings: np.ndarray  # BUCKETS + 1, DIMENSIONS
    filters: np.ndarray  # DIMENSIONS, one block of FILTERS columns for each place of each width
    bias: np.ndarray
    output: np.ndarray
    constant: float

    def places(self, distinct: pa.Array) -> np.ndarray:
        """Rows of ``embeddings`` for each word, and after them for the word that pads texts."""
        hashes = word_hashes(distinct, PREFIXES)
        rows = np.where(hashes > 0, hashes % np.uint64(BUCKETS), np.uint64(BUCKETS)).astype(np.int64)
        return np.vstack([rows, np.full((1, rows.shape[1]), BUCKETS)])

    def parts(self, rows: np.ndarray) -> np.ndarray:
        """What each word adds to every filter at every place."""
        vectors = self.embeddings[rows[:, 0]].copy()
        for column in rows.T[1:]:
            vectors += self.embeddings[column]
        return vectors @ self.filters

    def responses(self, parts: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Responses of all filters at each word; the last two words of ``codes`` start nothing."""
        n, column, out = len(codes) - max(WIDTHS) + 1, 0, []
        for width in WIDTHS:
            total = np.zeros((n, FILTERS), np.float32)
            for place in range(width):
                total += parts[codes[place : place + n], column : column + FILTERS]
                column += FILTERS
            out.append(total)
        return np.hstack(out)

    def decide(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.bias, 0) @ self.output + self.constant


def padded(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Codes with two words of padding after each text, and where the texts start."""
    pad, n = max(WIDTHS) - 1, len(words.starts) - 1
    starts = words.starts + pad * np.arange(n + 1)
    codes = np.full(starts[-1], len(words.distinct), np.int64)
    of_text = np.repeat(np.arange(n), np.diff(words.starts))
    codes[np.arange(len(words.codes)) + pad * of_text] = words.codes
    return codes, starts


def largest_responses(net: Network, words: Words) -> np.ndarray:
    """The largest response of every filter in each whole text, by blocks of bounded size."""
    codes, starts = padded(words)
    pad = max(WIDTHS) - 1
    codes = np.concatenate([codes, np.full(pad, len(words.distinct))])
    parts = net.parts(net.places(words.distinct))
    pooled = np.full((len(starts) - 1, len(WIDTHS) * FILTERS), -np.inf, np.float32)
    for at in range(0, starts[-1], BLOCK_WORDS):
        end = min(at + BLOCK_WORDS, starts[-1])
        first = int(np.searchsorted(starts, at, side="right")) - 1
        last = int(np.searchsorted(starts, end, side="left"))
        found = net.responses(parts, codes[at : end + pad])
        cuts = np.maximum(starts[first:last], at) - at
        pooled[first:last] = np.maximum(pooled[first:last], np.maximum.reduceat(found, cuts))
    return pooled


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.1, seed: int = 3) -> Network:
    """Fit a network to ``toxic`` (0 or 1) by AdaGrad, toxic and clean texts weighing the same."""
    rng = np.random.default_rng(seed)
    n_filters = len(WIDTHS) * FILTERS
    net = Network(
        rng.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS)).astype(np.float32),
        rng.normal(0, 0.3, (DIMENSIONS, sum(WIDTHS) * FILTERS)).astype(np.float32),
        np.zeros(n_filters, np.float32), np.full(n_filters, 0.3, np.float32), -1.0,
    )
    words = words_of(texts)
    rows = net.places(words.distinct)
    # embeddings start from how much oftener a bucket stands in toxic texts
    pairs = np.unique(np.repeat(np.arange(len(texts)), np.diff(words.starts)) * len(rows) + words.codes)
    text, word = pairs // len(rows), pairs % len(rows)
    seen = [np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)]
    for column in rows.T:
        buckets = np.unique(text * (BUCKETS + 1) + column[word])
        for kind in (0, 1):
            seen[kind] += np.bincount((buckets % (BUCKETS + 1))[toxic[buckets // (BUCKETS + 1)] == kind], minlength=BUCKETS + 1)
    # a few made-up rows of both kinds keep rare words near zero
    share = [seen[kind] / max(1, (toxic == kind).sum()) + 3 / len(toxic) for kind in (0, 1)]
    net.embeddings[:, 0] = 0.3 * np.log(share[1] / share[0])
    net.embeddings[BUCKETS] = 0
    net.filters[0] = 1 / np.repeat(WIDTHS, np.array(WIDTHS) * FILTERS)

    codes, starts = padded(words)
    weight = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum())) * len(toxic)
    places = [(f, place, sum(WIDTHS[:i]) * FILTERS + place * FILTERS + f % FILTERS)
              for i, width in enumerate(WIDTHS) for f in range(i * FILTERS, (i + 1) * FILTERS) for place in range(width)]
    of_filter, shift, column = (np.array(x) for x in zip(*places))
    squares = {k: np.full_like(v, 1e-4) for k, v in vars(net).items() if k != "constant"}
    square = 1e-4

    def step(name, gradient, at=slice(None)):
        squares[name][at] += gradient**2
        getattr(net, name)[at] -= rate * gradient / np.sqrt(squares[name][at])

    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for chosen in (order[i : i + batch] for i in range(0, len(order), batch)):
            # the batch's texts one after the other, each with its own padding
            size = starts[chosen + 1] - starts[chosen]
            own = np.concatenate([[0], np.cumsum(size)])
            here = codes[np.arange(own[-1]) + np.repeat(starts[chosen] - own[:-1], size)]
            here = np.concatenate([here, np.full(max(WIDTHS) - 1, len(words.distinct))])
            used, local = np.unique(here, return_inverse=True)
            found = net.responses(net.parts(rows[used]), local)
            best = np.array([found[a:b].argmax(axis=0) + a for a, b in zip(own, own[1:])])
            pooled = np.take_along_axis(found, best, axis=0)
            error = (1 / (1 + np.exp(-np.clip(net.decide(pooled), -30, 30))) - toxic[chosen]) * weight[chosen] / len(chosen)
            active = pooled + net.bias > 0
            back = (error[:, None] * net.output * active).astype(np.float32)
            # only the words under a filter's largest response learn from it
            word = rows[here[best[:, of_filter] + shift]]
            vectors = net.embeddings[word].sum(axis=2)
            slope = back[:, of_filter]
            to_filters = np.zeros_like(net.filters)
            np.add.at(to_filters.T, column, (vectors * slope[:, :, None]).sum(axis=0))
            to_words = slope[:, :, None] * net.filters[:, column].T[None]
            buckets, which = np.unique(word, return_inverse=True)
            gathered = np.zeros((len(buckets), DIMENSIONS), np.float32)
            np.add.at(gathered, which.reshape(word.shape), np.repeat(to_words[:, :, None], word.shape[2], axis=2))
            gathered[buckets == BUCKETS] = 0
            step("embeddings", gathered, buckets)
            step("filters", to_filters)
            step("output", (np.maximum(pooled + net.bias, 0) * error[:, None]).sum(axis=0).astype(np.float32))
            step("bias", back.sum(axis=0))
            square += error.sum() ** 2
            net.constant -= rate * error.sum() / np.sqrt(square)
    return net


@dataclass(frozen=True)
class ToxicityModel:
    net: Network | None
    languages: np.ndarray  # LANGUAGE_BUCKETS + 1, languages: log share of each word
    thresholds: np.ndarray
    slope: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        if self.net is None:
            return np.full(len(texts), self.slope)
        words = words_of(texts)
        logits = self.net.decide(largest_responses(self.net, words))
        return 1 / (1 + np.exp(-np.clip(self.slope * (logits - self.thresholds[spoken(self.languages, words)]) + np.log(BAR / (1 - BAR)), -30, 30)))


def language_shares(words: Words, langs: list[str | None]) -> np.ndarray:
    """Log share of each hashed word among the words of every language."""
    names = sorted({name for name in langs if name is not None}) or [""]
    bucket = (word_hashes(words.distinct)[:, 0] % np.uint64(LANGUAGE_BUCKETS)).astype(np.int64)[words.codes]
    of_text = np.repeat(np.array([names.index(name) if name in names else -1 for name in langs], np.int64), np.diff(words.starts))
    counts = np.array([np.bincount(bucket[of_text == i], minlength=LANGUAGE_BUCKETS) for i in range(len(names))]) + 0.1
    return np.log(counts / counts.sum(axis=1, keepdims=True)).T


def spoken(languages: np.ndarray, words: Words) -> np.ndarray:
    """The place of each text's likeliest language; the first for a text without words."""
    bucket = (word_hashes(words.distinct)[:, 0] % np.uint64(LANGUAGE_BUCKETS)).astype(np.int64)
    sums = np.zeros((len(words.starts) - 1, languages.shape[1]))
    of_text = np.repeat(np.arange(len(sums)), np.diff(words.starts))
    for i, shares in enumerate(languages.T):
        sums[:, i] = np.bincount(of_text, weights=shares[bucket][words.codes], minlength=len(sums))
    return sums.argmax(axis=1)


def threshold(logits: np.ndarray, toxic: np.ndarray, prior: float = 0.0, trust: float = 0.0) -> float:
    """The cut with the fewest errors, nearer to the clean side of its gap: a text with a single
    insult responds less than most toxic ones.

    ``trust`` errors are charged for every unit of distance from ``prior``, which decides where
    few rows of a language are known.
    """
    order = np.argsort(logits)
    x, y = logits[order], toxic[order]
    cuts = np.concatenate([[x[0] - 1], (x[1:] + 2 * x[:-1]) / 3, [x[-1] + 1]]) if len(x) else np.array([prior])
    missed = np.concatenate([[0], np.cumsum(y)])
    alarms = np.concatenate([[0], np.cumsum(1 - y)])
    errors = missed + alarms[-1] - alarms
    gap = np.concatenate([[1], np.diff(x), [1]]) if len(x) else np.ones(1)
    return float(cuts[np.argmin(errors + trust * np.abs(cuts - prior) - 1e-3 * np.minimum(gap, 5))])


def fit(
    docs: DataFrame, labels: DataFrame, toxic_rows: int = 2500, clean_rows: int = 3500, text_chars: int = 6000
) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text, lang) and ``labels`` (doc_id, toxic: 1 toxic, 0 clean).

    The driver gets at most ``toxic_rows`` and ``clean_rows`` texts, chosen by a hash of their
    ids, of ``text_chars`` characters at most; a longer text gives a passage. Rows set apart, rows
    without id and labels other than 0 and 1 are not used; an id labelled several times counts
    once, as toxic if any of its labels says so. Where one kind is missing, every score is the same:
    0 without toxic rows, 1 without clean ones.
    """
    usable = labels.where(~set_apart(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    usable = usable.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    order = F.xxhash64("doc_id")
    parts = [usable.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(n) for kind, n in ((1, toxic_rows), (0, clean_rows))]
    room = F.greatest(F.char_length("text") - text_chars, F.lit(0)) + 1
    passage = F.substring(F.col("text"), (F.pmod(F.xxhash64("doc_id", F.lit(1)), room) + 1).cast("int"), F.lit(text_chars))
    chosen = docs.select("doc_id", passage.alias("text"), "lang").join(F.broadcast(parts[0].union(parts[1])), "doc_id")
    once = chosen.where("text is not null").groupBy("doc_id", "toxic").agg(F.min(F.struct("text", "lang")).alias("row"))
    rows = sorted(once.select("doc_id", "toxic", "row.*").collect(), key=lambda r: r["doc_id"])
    toxic = np.array([r["toxic"] for r in rows], np.int64)
    if len(set(toxic)) < 2:
        return ToxicityModel(None, np.zeros((1, 1)), np.zeros(1), float(toxic.all()) if len(toxic) else 0.0)
    texts = pa.array([r["text"] for r in rows])
    languages = language_shares(words_of(texts), [r["lang"] for r in rows])

    # every fourth row of each kind is kept for the thresholds
    rank = np.zeros(len(toxic), np.int64)
    for kind in (0, 1):
        rank[toxic == kind] = np.arange((toxic == kind).sum())
    kept = rank % 4 == 3 if min((toxic == 0).sum(), (toxic == 1).sum()) > 3 else np.ones(len(toxic), bool)
    learned = ~kept if not kept.all() else kept
    net = train(texts.filter(pa.array(learned)), toxic[learned])
    words = words_of(texts.filter(pa.array(kept)))
    logits, known = net.decide(largest_responses(net, words)), toxic[kept]
    spread = float(np.std(logits)) + 1e-6
    common = threshold(logits, known)
    spoken_in = spoken(languages, words)
    thresholds = np.array(
        [threshold(logits[spoken_in == i], known[spoken_in == i], common, 1 / spread) for i in range(languages.shape[1])]
    )
    return ToxicityModel(net, languages, thresholds, 2 / spread)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, how likely the whole text is toxic; from ``BAR`` on it is taken for toxic.

    Only ``text`` is looked at. A null text counts as empty; texts without words and repeated rows
    get equal scores. A very long text is a piece of its own and its filters slide in blocks. A
    column named ``score`` is replaced.
    """
    docs = docs.drop("score")

    def run(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            found = pa.array(model.probability(batch.column("text")).astype(float))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, extended(docs, score=T.DoubleType()))
