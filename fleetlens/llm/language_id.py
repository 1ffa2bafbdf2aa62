"""Language identification by cross-parsing.

A suffix automaton of sample text per language knows every string that occurs in it. A text
is parsed into the longest phrases found there, one after another; text in the sample's own
language falls into few long phrases, other text into many short ones. The language with the
fewest phrases per character wins. Phrases end with words, so each distinct word of a batch is
parsed once, whatever the length of the texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.common import extended, held_out, slices

#: Bounds of the sample: documents a language (on average) and characters of each.
SAMPLE_DOCS, EXCERPT_CHARS = 60, 1000
UNKNOWN = "und"
NOT_LETTERS = r"[^\p{L}\p{M}]+"


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the automaton that accepts every substring of ``text``; state 0 starts."""
    steps: list[dict[str, int]] = [{}]
    link, longest = [-1], [0]
    last = 0
    for ch in text:
        new = len(steps)
        steps.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        at = last
        while at >= 0 and ch not in steps[at]:
            steps[at][ch] = new
            at = link[at]
        if at >= 0:
            target = steps[at][ch]
            if longest[target] == longest[at] + 1:
                link[new] = target
            else:  # split: the target also ends longer strings that ch doesn't follow here
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                longest.append(longest[at] + 1)
                link[target] = link[new] = copy
                while at >= 0 and steps[at].get(ch) == target:
                    steps[at][ch] = copy
                    at = link[at]
        last = new
    return steps


def count_phrases(word: str, steps: list[dict[str, int]]) -> int:
    """Phrases of a greedy parse; a character the sample lacks is one of its own."""
    start, state, n = steps[0], 0, 0
    for ch in word:
        following = steps[state].get(ch)
        if following is None:
            n += 1
            if state:
                following = start.get(ch, 0)
                n += not following
            else:
                following = 0
        state = following
    return n + (state != 0)


class Parser:
    """Phrases per language of each word, remembered for up to about ``max_words`` words."""

    def __init__(self, samples: tuple[tuple[str, str], ...], max_words: int = 500_000):
        self.langs = [lang for lang, _ in samples]
        self._automata = [suffix_automaton(text) for _, text in samples]
        self._max_words = max_words
        self._known: dict[str, list[int]] = {}

    def phrases(self, words: list[str]) -> np.ndarray:
        if len(self._known) > self._max_words:
            self._known.clear()
        for word in words:
            if word not in self._known:
                bounded = f" {word} "
                self._known[word] = [count_phrases(bounded, a) if word else 0 for a in self._automata]
        return np.array([self._known[w] for w in words], float).reshape(len(words), len(self.langs))


@lru_cache(maxsize=2)
def load_parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(samples)


def words_of(texts: pa.Array) -> pa.ListArray:
    """Runs of letters, in small letters; blanks at the ends give empty strings."""
    return pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), NOT_LETTERS, " "), " ")


def sample(docs: DataFrame) -> DataFrame:
    """Excerpts (lang, key, text) of about ``SAMPLE_DOCS`` documents of each language.

    Languages are counted first; then a hash of the id picks the documents in one more scan.
    A document without id goes by its text. Each counts once and gives one excerpt however
    often it is repeated, so the sample's size depends on the number of languages alone.
    """
    usable = docs.where(~held_out(F.col("doc_id")) & F.col("text").isNotNull() & F.col("lang").isNotNull())
    usable = usable.select(F.coalesce("doc_id", F.xxhash64("text")).alias("key"), "lang", "text")
    counts = usable.groupBy("lang").agg(F.count_distinct("key").alias("_n"))
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    room = F.greatest(F.char_length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("key", F.lit(1)), room) + 1).cast("int")
    return (
        usable.join(F.broadcast(counts), "lang")
        .where(chance * F.col("_n") < SAMPLE_DOCS)
        .groupBy("lang", "key")
        .agg(F.min(F.substring(F.col("text"), start, F.lit(EXCERPT_CHARS))).alias("text"))
    )


def learn(docs: DataFrame) -> tuple[tuple[str, str], ...]:
    """Sample text for each language in ``docs`` (doc_id, text, lang), sorted by language.

    Rows held out or without text or language are not used.
    """
    rows = sample(docs).collect()
    rows.sort(key=lambda r: (r["lang"], r["key"]))
    samples: dict[str, list[str]] = {}
    for row, words in zip(rows, words_of(pa.array([r["text"] for r in rows], pa.string())).to_pylist()):
        samples.setdefault(row["lang"], []).extend(w for w in words if w)
    # the same length for all, else the longer sample would know more phrases
    shortest = min((sum(map(len, s)) + len(s) for s in samples.values() if s), default=0)
    length = max(shortest, SAMPLE_DOCS * EXCERPT_CHARS // 4)
    return tuple((lang, f" {' '.join(words)} "[:length]) for lang, words in sorted(samples.items()) if words)


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for each whole text; only ``text`` is looked at.

    The score runs from 0 (a tie) to 1: by what share the best language needs fewer phrases
    than the second best. Ties go to the language first in the
    alphabet. Texts without a letter, and all texts if nothing was learned, give ``und`` and 0.
    Columns of these names are replaced; repeated rows get equal answers.
    """
    docs = docs.drop("lang_pred", "score")

    def run(batches):
        parser = load_parser(samples)
        names = np.array([*parser.langs, UNKNOWN], object)
        for batch in slices(batches, "text"):
            words = words_of(batch.column(batch.schema.get_field_index("text")))
            coded = words.flatten().dictionary_encode()
            phrases = parser.phrases(coded.dictionary.to_pylist())
            starts = np.asarray(words.offsets)[:-1] - words.offsets[0].as_py()
            totals = np.add.reduceat(phrases[coded.indices.to_numpy()], starts, axis=0)
            if parser.langs:
                best = totals.argmin(axis=1)
                least = totals.min(axis=1)
                second = np.partition(totals, 1, axis=1)[:, 1] if len(parser.langs) > 1 else np.full(len(totals), np.inf)
                # combining marks alone, as in some emoji, are no words of a language
                lettered = pc.match_substring_regex(batch.column("text"), r"\p{L}")
                has_letters = (least > 0) & pc.fill_null(lettered, False).to_numpy(zero_copy_only=False)
                score = np.where(has_letters, 1 - least / np.maximum(second, 1), 0.0)
                best = np.where(has_letters, best, len(parser.langs))
            else:
                best, score = np.zeros(len(totals), int), np.zeros(len(totals))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(run, extended(docs, lang_pred=T.StringType(), score=T.DoubleType()))
