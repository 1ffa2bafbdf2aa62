"""Document quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so a policy (a named set of rules) is a bit mask: changing policy, or asking what
each rule alone removes, reads the ledger and not the texts. All of it is built from DataFrame
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
#: ASCII white space, as in a Java character class and as a set of characters
BLANKS, BLANK_CHARS = r"[\x20\x09-\x0D]", " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"

#: rule: when is it failed? The position in this table is the bit, so new rules go to the end
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_upper > word_chars",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
BASE = ("few_words", "repeated_words")
#: versioned policies: the rules a document must pass
POLICIES = {"v1": BASE, "v2": tuple(RULES)}


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measurements that the rules use to ``docs`` (text and any other columns).

    n_words, word_chars (characters in words), n_symbols, n_upper (capital letters), n_lines
    (lines with a word), n_dup_lines (of those, equal to an earlier line) and n_repeat_words
    (words inside an 8-word window that occurs at least twice). A null text has none of them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANK_CHARS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANK_CHARS)) != "")

    def count_of(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(text, pattern, "")).cast("long")

    step = docs.withColumns(
        {
            "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS + "+")),
            "_lines": lines,
            "n_symbols": count_of(f"[^{SYMBOLS}]+"),
            "n_upper": count_of(r"\P{Lu}+"),
        }
    )
    n = F.size("_words")
    step = step.withColumns(
        {
            "n_words": n.cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    ).drop("_words", "_lines")
    last = F.col("n_words").cast("int") - (WINDOW_WORDS - 1)
    step = step.withColumn(
        "_windows",
        F.when(
            last > 1,
            F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW_WORDS))),
        ).otherwise(F.array().cast("array<bigint>")),
    ).drop("_hashes")
    return repeated_words(step).drop("_windows")


def repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words from ``_windows``, the hashes of a text's windows in order.

    Most texts repeat nothing, which a set of the hashes shows; only for the others are the
    windows sorted to find equal neighbours, and the places they cover counted.
    """
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_sorted", F.when(repeats, by_hash))

    def has_twin(entry: Column, i: Column) -> Column:
        return (F.get("_sorted", i - 1)["h"] == entry["h"]) | (F.get("_sorted", i + 1)["h"] == entry["h"])

    twins = F.filter("_sorted", lambda entry, i: F.coalesce(has_twin(entry, i), F.lit(False)))
    df = df.withColumn("_places", F.sort_array(F.transform(twins, lambda entry: entry["i"])))
    # a window adds eight words, or as many as lie before the next repeated window
    covered = F.aggregate(
        "_places",
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("at")),
        lambda seen, at: F.struct(
            (seen["n"] + F.least(F.lit(WINDOW_WORDS), at - seen["at"])).alias("n"), at.alias("at")
        ),
    )["n"]
    # The partition number, times zero, keeps filters above this column: pushed down, they would
    # spell out every step from the text on, once for each mention of it.
    here = F.spark_partition_id() * 0
    return df.withColumn("n_repeat_words", (F.coalesce(covered, F.lit(0)) + here).cast("long")).drop("_sorted", "_places")


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with the measurements and ``failed``, a bit per failed rule.

    A null or empty text fails ``few_words`` alone. Rows are judged one by one, so repeated
    rows and null ids are kept. Columns of ``docs`` named like a measurement are replaced.
    """
    measured = measure(docs)
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long")).drop("text")


def passes(rules: tuple[str, ...]) -> Column:
    """Whether a row of the ledger passes all of ``rules``."""
    return F.col("failed").bitwiseAND(F.lit(mask(rules))) == 0


def ablation(entries: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger shrinks to one row per combination of failed rules before anything else.
    """
    chosen = F.col("failed").bitwiseAND(F.lit(mask(rules))).alias("failed")
    combinations = entries.select(chosen).groupBy("failed").agg(F.count("*").alias("n"))
    table = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in rules])
    return (
        combinations.select("failed", "n", F.inline(table))
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_rejected_alone"),
        )
    )
