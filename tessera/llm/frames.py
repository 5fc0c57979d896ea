"""Steps that several corpus operators share: stored intermediate tables and components of links."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_path

# What the corpus operators count as white space: the blank and \t \n \v \f \r.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that it ran, not the
    steps before the written table.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str = "__row") -> DataFrame:
    """``df`` with a number for every row, which no other row has and which stays whenever ``df`` is read.

    A row of a Parquet table is known by its file and its place there, so the table is not written
    again; any other frame is stored first.  Up to 2^40 rows a file.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = stored(df, "rows")
    files = df.select(F.col("_metadata.file_path").alias("__file")).distinct()
    files = files.withColumn("__first", F.shiftleft((F.row_number().over(Window.orderBy("__file")) - 1).cast("long"), 40))
    rows = df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__at"))
    return rows.join(F.broadcast(files), "__file").withColumn(name, F.col("__first") + F.col("__at")).drop("__file", "__first", "__at")


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node but the smallest of each: columns id, component.

    ``links`` has long columns ``a`` and ``b``.  The component is its smallest id.
    Every round points each neighbour of a node to the smallest node around it, so
    that components shrink to stars in a number of rounds that grows with the
    logarithm of their width.  Both halves of a round are joins on per-node minima,
    which Spark combines before it shuffles, so a node with many links is no hot spot.
    """
    star = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    star, seen = stored(star, "links"), None
    while True:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        star = stored(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
        state = star.agg(F.count("*"), F.sum(F.hash("a", "b"))).first()
        if state == seen:
            return star.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = state
