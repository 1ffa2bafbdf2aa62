"""Stages of the corpus pipeline on tables with odd ids. All texts are made up for the tests."""

import os

import pyarrow as pa

import corpus_pipeline
from fleetlens.llm import jaccard_join, packing


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(7, a), (7, b), (3, b), (5, c), (5, c), (None, c), (None, a + " end"), (None, "alone here"), (None, "alone here")]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, n int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "alone here"), (3, b), (5, c), (7, a)]


def test_near_duplicates_send_texts_in_small_batches(spark, tmp_path, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    profiles, found = jaccard_join.profiles, []

    def look(docs):
        found.extend(row.size for row in docs.coalesce(1).mapInArrow(sizes, "size long").collect())
        return profiles(docs)

    monkeypatch.setattr(jaccard_join, "profiles", look)
    rows = [(i, " ".join(f"w{i}-{j}" for j in range(3000))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = jaccard_join.near_duplicate_groups(spark, docs, os.path.join(tmp_path, "near"))
    assert groups.where("component_id = doc_id").count() == len(rows)
    assert sum(found) > 6_000_000 and max(found) < 2 * jaccard_join.SLICE_BYTES


def test_packing_sends_texts_in_small_batches(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    monkeypatch.setenv("TOKENIZER_DIR", "not read here")
    monkeypatch.setattr(packing, "pack_documents", lambda docs, *_: docs.coalesce(1).mapInArrow(sizes, "size long"))
    rows = [(i, " ".join(f"w{i}-{j}" for j in range(3000))) for i in range(300)]
    found = [row.size for row in corpus_pipeline.pack(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()]
    assert sum(found) > 6_000_000 and max(found) < 2 * packing.SLICE_BYTES
