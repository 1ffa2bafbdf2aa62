"""Access to a folder of fleet tables stored as ``<folder>/<name>.parquet``.

Every reader is lazy: nothing is scanned until an action runs, so Catalyst pushes the
filters and column selections of each query down into the Parquet scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_NAMES = (
    "telemetry",
    "topic_records",
    "sensor_feed",
    "anomalies",
    "injected_faults",
    "predictions",
    "fleet_roster",
    "missions",
    "operator_actions",
    "load_trials",
    "road_nodes",
    "road_edges",
    "power_feed",
    "generated_sql",
)


class Tables:
    """Lazy handle on the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an append-only Parquet tree with schema merging.

    Files written by different versions of a job may carry different columns, so the
    schemas are merged and the result is projected onto ``schema`` (missing columns
    become null). A folder without data files gives an empty table of ``schema``.
    Zero-byte files, which a writer leaves when it dies before its first row, are passed
    over; any other damaged file fails the read.
    """
    try:
        listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
        # this reader leaves out files without a byte
        paths = [row["path"] for row in listed.load(path).select("path").collect()]
        if not paths:
            return spark.createDataFrame([], schema)
        df = spark.read.options(mergeSchema="true", basePath=path).parquet(*paths)
    except Exception as exc:  # the folder is missing or holds no Parquet files
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    from pyspark.sql import functions as F

    cols = []
    present = set(df.columns)
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_sink(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """What a job has written to ``path`` so far, with the columns of ``like``; maybe nothing."""
    try:
        return spark.read.schema(like.schema).parquet(path)
    except Exception as exc:  # the sink holds no files yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], like.schema)
        raise


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A name for a new folder under the shared checkpoint folder; runs never share one."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors share for intermediate data, set up for ``checkpoint()``.

    It is ``spark.checkpoint.dir``, else what the session gave to ``setCheckpointDir``. A
    local session without either gets a temporary folder; on a cluster that would be a
    different disk for every executor, so there it is an error.
    """
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    base = spark.conf.get("spark.checkpoint.dir", None) or (current.get() if current.isDefined() else None)
    if not base:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="fleetlens-")
    if "://" not in base:
        base = f"file://{os.path.abspath(base)}" if context.master.startswith("local") else base
    if not current.isDefined():
        context.setCheckpointDir(base)
    return base
