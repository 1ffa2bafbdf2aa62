"""Outlier-model jobs: train and store the forest, and score ticks with it."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import faults as FA
from fleetlens.operators import outliers as OU
from fleetlens.sources.tables import Tables, ensure_checkpoint_dir, scratch_dir


def load_model(spark: SparkSession, model_path: str):
    """The stored forest and threshold at ``model_path``, or None when nothing is stored."""
    try:
        nodes = spark.read.parquet(model_path)
    except Exception as exc:  # nothing stored yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    # the node table is bounded by construction: trees x (2 x 256 - 1) rows
    pdf = nodes.toPandas()
    if pdf.empty:
        return None
    return OU.Forest(pdf), float(pdf["threshold"].iloc[0])


def _training_rows(t: Tables) -> DataFrame:
    return FA.nominal_history(t.telemetry, t.injected_faults)


def _model_path(spark: SparkSession, tables_dir: str) -> str:
    """Each folder of tables has one model under the session's checkpoint folder, so later jobs use
    the one that an earlier job trained."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/outlier-model-{zlib.crc32(tables_dir.encode()):08x}"


def _scored(nominal: DataFrame, forest: OU.Forest) -> DataFrame:
    """Key, ts and score of every training row."""
    scored = OU.with_scores(nominal.select("run_id", "robot_id", "ts", *OU.FEATURES), forest)
    return scored.filter(F.col("score").isNotNull()).select("run_id", "robot_id", "ts", "score")


def _train(spark: SparkSession, tables_dir: str, model_path: str) -> tuple[OU.Forest, float, DataFrame]:
    """Train a model and store it at ``model_path``; also returns the scores of its training rows,
    which the threshold needs anyway."""
    nominal = _training_rows(Tables(spark, tables_dir))
    # written once and read back, so that the stored forest is the one that scored
    folder = scratch_dir(spark, "outlier-training")
    OU.train(nominal).write.parquet(f"{folder}/trees")
    nodes = spark.read.parquet(f"{folder}/trees")
    forest = OU.Forest(nodes.toPandas())
    _scored(nominal, forest).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    threshold = OU.threshold_of(scores.select("score"))
    nodes.withColumn("threshold", F.lit(threshold)).coalesce(1).write.mode("errorifexists").parquet(model_path)
    return forest, threshold, scores


def fit(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> tuple[OU.Forest, float]:
    """The forest and threshold stored at ``model_path``; trained and stored there when absent."""
    model_path = model_path or _model_path(spark, tables_dir)
    return load_model(spark, model_path) or _train(spark, tables_dir, model_path)[:2]


def train_outlier_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score and flag every training (nominal) tick with the stored or newly trained model."""
    model_path = model_path or _model_path(spark, tables_dir)
    stored = load_model(spark, model_path)
    if stored:
        forest, threshold = stored
        scores = _scored(_training_rows(Tables(spark, tables_dir)), forest)
    else:
        _, threshold, scores = _train(spark, tables_dir, model_path)
    return scores.select("run_id", "robot_id", "ts", "score", (F.col("score") > F.lit(threshold)).alias("flagged"))


def if_anomaly(forest, threshold: float):
    return lambda df: OU.with_scores(df, forest).withColumn(
        "if_anomaly", F.coalesce((F.col("score") > F.lit(threshold)).cast("int"), F.lit(0))
    ).drop("score")


def score_outliers(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """if_anomaly for every tick, from the stored model (trained first when absent)."""
    forest, threshold = fit(spark, tables_dir, model_path)
    tel = Tables(spark, tables_dir).telemetry
    return if_anomaly(forest, threshold)(tel).select("ts", "robot_id", "run_id", "if_anomaly")
