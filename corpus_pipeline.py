"""From raw documents to packed training sequences.

Each stage takes what the one before kept, with the columns of ``documents``, and the last
returns the packed pieces. A stage's result is written before the next one reads it, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.session import session_settings
from fleetlens.llm import jaccard_join, jobs, packing, quality_classifier, quality_rules
from fleetlens.sources.tables import scratch_dir


def drop_bad_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the compression classifier scores at its bar or higher."""
    model = quality_classifier.fit(docs, jobs.table(spark, tables_dir, "labels"))
    return quality_classifier.score(docs, model).where(F.col("score") >= jobs.QUALITY_BAR).select(*docs.columns)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    kept = quality_rules.ledger(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    return kept.where(quality_rules.passes(quality_rules.POLICIES["v2"])).select("row.*")


def in_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` as rows of files, each with a place of its own; written to ``folder`` if they aren't yet."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        docs.write.parquet(folder)
        return spark.read.parquet(folder)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest doc_id.

    A doc_id may repeat or be null, so rows are told apart by a hash of their place in the files.
    """
    folder = scratch_dir(spark, "near-duplicates")
    docs = in_files(spark, docs, f"{folder}/rows")
    key = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    texts = docs.select(key.alias("doc_id"), "text")
    groups = jaccard_join.near_duplicate_groups(spark, texts, folder).select(F.col("doc_id").alias("key"), "component_id")
    ids = docs.select(key.alias("key"), "doc_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    grouped = ids.join(groups, "key").withColumn("order", order)
    first = grouped.groupBy("component_id").agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1")
    # the rows to drop are the fewer ones; written, they can be sent to the texts and not the texts to them
    grouped.join(first, "component_id").where("order != first").select("key").write.parquet(f"{folder}/dropped")
    dropped = spark.read.parquet(f"{folder}/dropped")
    return docs.withColumn("_key", key).join(dropped, F.col("_key") == F.col("key"), "left_anti").drop("_key")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left and pack it into sequences.

    The pieces are written here, since only then texts go to Python in batches as small as the
    slices that are encoded. Spark would collect up to 64 MB of texts a batch, held on both sides.
    """
    folder = f"{scratch_dir(spark, 'packing')}/pieces"
    pieces = packing.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.json"), jobs.PACKING_END, jobs.SEQUENCE_TOKENS)
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": packing.SLICE_BYTES}):
        pieces.write.parquet(folder)
    return spark.read.parquet(folder)


STAGES = [
    ("quality classifier", drop_bad_quality),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result lies under the scratch folder."""
    folder = scratch_dir(spark, "corpus")
    docs = jobs.table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{i + 1}")
        docs = spark.read.parquet(f"{folder}/stage-{i + 1}")
    return docs
