"""One clean tick per robot and instant, kept up to date in a table by day.

Every micro-batch is merged with the stored days that it has ticks for; the latest delivery of a
tick wins, so neither order nor repeats matter. The merged days are written aside first and then
replace the stored ones. If a run dies in between, the next one finds them there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import ROBOT_KEY, TELEMETRY_COLUMNS
from fleetlens.sources import messages as MS
from fleetlens.sources.tables import Tables, read_sink, scratch_dir
from fleetlens.streaming.archive import _archive

DAY_MS = 86_400_000
DELIVERY = ("broker_ts", "partition", "offset")
#: Days since 1970 that have a date of four-digit years.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def delivered_ticks(records: DataFrame) -> DataFrame:
    """Decodable ticks with their delivery and the UTC date of ``ts`` (null beyond the year 9999)."""
    day = F.floor(F.col("ts") / DAY_MS)
    date = F.when(day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.try_cast("int")))
    ticks = MS.decoded_ticks(records).where("ok")
    return ticks.select(*TELEMETRY_COLUMNS, *[f"record.{c}" for c in DELIVERY], date.alias("day"))


def latest_deliveries(ticks: DataFrame) -> DataFrame:
    """One row per robot key and instant, taken whole from the latest delivery."""
    key = (*ROBOT_KEY, "ts")
    rest = [c for c in ticks.columns if c not in key]
    newest = F.max_by(F.struct(*rest), F.struct(*DELIVERY)).alias("newest")
    return ticks.groupBy(*key).agg(newest).select(*key, "newest.*").select(*ticks.columns)


def curate_telemetry(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, checkpoint: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Merge the telemetry records that have arrived into the table at ``table_path``; returns all it holds.

    Days without new records aren't touched. A merged day is one file unless it is large.
    """
    t = Tables(spark, tables_dir)
    table_path = table_path or scratch_dir(spark, "curated-telemetry")
    checkpoint = checkpoint or scratch_dir(spark, "curated-checkpoint")
    like = delivered_ticks(t.topic_records)

    def merge(batch: DataFrame, batch_id: int) -> None:
        aside = f"{checkpoint.rstrip('/')}-merged/batch-{batch_id}"
        file_system, finished = _file(spark, f"{aside}/_SUCCESS")
        left_by_earlier_run = file_system.exists(finished)
        if not left_by_earlier_run:
            new = delivered_ticks(batch).persist()  # decoding costs more than storing
            days = [row.day for row in new.select("day").distinct().collect()]  # a value a day
            touched = F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() & F.lit(None in days))
            stored = read_sink(spark, table_path, like).where(touched)
            latest_deliveries(stored.unionByName(new)).write.mode("overwrite").parquet(aside)
            new.unpersist()
        merged = spark.read.schema(like.schema).parquet(aside).hint("rebalance", "day")
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_path)
        if not left_by_earlier_run:
            file_system.delete(finished.getParent(), True)

    _archive(spark, t.path("topic_records"), merge, checkpoint, files_per_trigger)
    return read_sink(spark, table_path, like).select(*TELEMETRY_COLUMNS, "day")


def _file(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it knows it."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()), file
