"""Road maps kept as one JSON document each, with a list of nodes and a list of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT = (
    "nodes array<struct<id: string, x: double, y: double, kind: string>>,"
    " edges array<struct<id: string, `from`: string, `to`: string, capacity: int, length: double>>"
)


def read_road_map(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The node table and the edge table of the document at ``path``, each with its order there (``seq``).

    All entries are kept as they stand: nodes without roads, several edges between the same
    nodes and edges to unknown nodes. Other fields of the document are passed over; one that
    isn't valid JSON is an error.
    """
    document = spark.read.schema(DOCUMENT).json(path, multiLine=True, mode="FAILFAST")

    def table(name: str) -> DataFrame:
        entries = document.select(F.posexplode(name).alias("seq", "entry"))
        return entries.select("entry.*", F.col("seq").cast("long").alias("seq"))

    return table("nodes"), table("edges")


def map_elements(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes and edges in one table: ``element`` tells them apart, and an edge has the positions
    of its ends, null where the map doesn't have the node."""
    ends = nodes.groupBy("id").agg(F.min(F.struct("seq", "x", "y")).alias("at"))
    start, end = (ends.select(F.col("id").alias(c), F.struct("at.x", "at.y").alias(f"{c}_position")) for c in ("from", "to"))
    roads = edges.join(start, "from", "left").join(end, "to", "left").withColumn("element", F.lit("edge"))
    return nodes.withColumn("element", F.lit("node")).unionByName(roads, allowMissingColumns=True)
