"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job is a function of (spark, tables_dir). Vocabulary files are read on the executors;
their folder comes from the environment variable TOKENIZER_DIR unless it is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    byte_bpe,
    jaccard_join,
    language_id,
    lexical_search,
    main_text,
    packing,
    prefix_trie,
    quality_classifier,
    quality_rules,
    token_records,
    top_k_search,
    toxicity,
    warc,
)
from fleetlens.llm.common import held_out
from fleetlens.sources.tables import scratch_dir

#: A document scored below this is taken for bad.
QUALITY_BAR = 0.3
SEQUENCE_TOKENS = 1024
RECORD_END, PACKING_END = 2, 0


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_classifier.fit(docs, table(spark, tables_dir, "labels"))
    return quality_classifier.score(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_BAR).cast("int").alias("predicted"),
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = table(spark, tables_dir, "documents")
    samples = language_id.learn(docs.select("doc_id", "text", "lang"))
    return language_id.identify(docs.select("doc_id", "text"), samples).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return jaccard_join.near_duplicate_groups(spark, docs, scratch_dir(spark, "near-duplicates"))


def write_token_records(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token records, digested from the files written."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    path = vocabulary("byte_bpe_50k.json", tokenizer_dir)
    return token_records.write_and_read(spark, docs, path, scratch_dir(spark, "token-records"), RECORD_END)


def search_vectors(spark: SparkSession, tables_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` nearest vectors of every ``every``-th one by whole-number inner product."""
    vectors = table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), top_k_search.scaled(F.col("embedding")).alias("vector")
    )
    found = top_k_search.top_k(vectors, vectors.where(F.col("id") % every == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    return main_text.main_texts(table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def pack_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences."""
    docs = table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json", tokenizer_dir), PACKING_END, SEQUENCE_TOKENS)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages as web archives, described from the records read back."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    records = warc.write_and_read(spark, pages, scratch_dir(spark, "archives"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encode_bytes(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of what they decode to."""
    docs = table(spark, tables_dir, "documents")
    return byte_bpe.digests(docs, vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir))


def apply_quality_rules(spark: SparkSession, tables_dir: str, policy: str = "v2") -> DataFrame:
    """The rule ledger of all documents, judged by a policy."""
    entries = quality_rules.ledger(table(spark, tables_dir, "documents").select("doc_id", "text"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return entries.select(
        "doc_id",
        *measures,
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.POLICIES[policy]).alias("kept"),
        "failed",
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones not set apart."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = toxicity.fit(docs, table(spark, tables_dir, "labels"))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        toxicity.set_apart(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.BAR).cast("int").alias("predicted"),
    )


def map_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of all openings of the conversations."""
    folder = scratch_dir(spark, "openings")
    conversations = table(spark, tables_dir, "conversations")
    turns = prefix_trie.numbered_turns(conversations)
    return prefix_trie.tree(spark, turns, turns.select("conv_id").distinct(), folder)


def search_documents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that answer each benchmark item best."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return lexical_search.search(docs, table(spark, tables_dir, "benchmark"), k)
