"""Word search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from fleetlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs = sum(1 for _, bag in bags if bag)
    n_words = sum(bag.total() for _, bag in bags)
    holding = Counter(t for _, bag in bags for t in bag)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // max(1, n_words)
            score = 0
            for t in terms(text):
                if t in bag:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    score += weight * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def search(spark, docs, items, k):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "7 as score", "'x' as item_id")
    found = lexical_search.search(docs.repartition(3), spark.createDataFrame(items, "item_id long, text string"), k)
    return sorted(tuple(r) for r in found.collect())


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    known = ["Été", "the", "THE", "a1", "x_y", "naïve", *(f"w{i}" for i in range(400))]

    def text(n):
        return " ".join(rng.choices(known, weights=[400 / (i + 1) for i in range(len(known))], k=n))

    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(500)]
    docs += [(1000 + i, "common words w399 w398") for i in range(40)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "\0 -- !"), (2003, "w7 " * 200_000), (None, "w7 w8"), docs[3], docs[3]]
    items = [(i, text(rng.choice([2, 10, 60]))) for i in range(30)]
    items += [(40, "w399"), (41, None), (42, "unheard of"), (43, "w398 w398 W398")]
    assert search(spark, docs, items, 10) == ranked(docs, items, 10)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 1000)  # several blocks of queries
    assert search(spark, docs, items, 3) == ranked(docs, items, 3)


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a")], 5) == []
    assert search(spark, [(1, "a")], [], 5) == []
