"""The toxicity network on texts made up for the tests; the insults are invented words."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import toxicity
from fleetlens.llm.words import words_of

LANGUAGES = {"aa": ("ka", "lo", "mi", "tu", "re"), "bb": ("sch", "ung", "pfe", "eit", "ach")}
INSULTS = {"aa": "blorg", "bb": "grumpf"}


def made_up(rng, lang, n, toxic):
    words = ["".join(rng.choices(LANGUAGES[lang], k=rng.randint(1, 4))) for _ in range(n)]
    if toxic:
        for _ in range(3):
            words.insert(rng.randrange(len(words)), INSULTS[lang] + "".join(rng.choices(LANGUAGES[lang], k=1)))
    return " ".join(words)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1200):
        lang, toxic = rng.choice("ab") * 2, int(rng.random() < 0.25)
        rows.append((i, made_up(rng, lang, rng.randint(5, 80), toxic), lang, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").checkpoint()


@pytest.fixture(scope="module")
def model(documents):
    return toxicity.fit(documents.select("doc_id", "text", "lang"), documents.select("doc_id", "toxic"))


def test_texts_not_learned_from_are_judged_right(documents, model):
    apart = documents.where(toxicity.set_apart(F.col("doc_id")))
    scored = toxicity.score(apart.withColumn("score", F.lit("old")), model).collect()
    assert len(scored) > 200 and all(0 <= r.score <= 1 for r in scored)
    right = sum((r.score >= toxicity.BAR) == (r.toxic == 1) for r in scored)
    assert right / len(scored) > 0.97


def test_whole_text_counts(model):
    clean = made_up(random.Random(1), "aa", 150_000, False)
    texts = pa.array([clean, clean + " blorgka blorglo blorgmi", None, "", "!?"])
    low, high, *empty = model.probability(texts)
    assert low < toxicity.BAR <= high
    assert len(set(empty)) == 1 and empty[0] < toxicity.BAR


def test_filters_in_blocks_equal_one_pass(model, monkeypatch):
    words = words_of(pa.array(["a b c d e", "", "blorgka lo mi", "x", "re re re re blorgtu"]))
    whole = toxicity.largest_responses(model.net, words)
    monkeypatch.setattr(toxicity, "BLOCK_WORDS", 3)
    assert (toxicity.largest_responses(model.net, words) == whole).all()


def test_labels_of_one_kind(spark, documents):
    docs = documents.select("doc_id", "text", "lang")
    for labels, score in ((documents.where("toxic = 0"), 0.0), (documents.where("toxic = 1"), 1.0), (documents.limit(0), 0.0)):
        found = toxicity.score(docs.limit(3), toxicity.fit(docs, labels.select("doc_id", "toxic")))
        assert {r.score for r in found.collect()} == {score}
