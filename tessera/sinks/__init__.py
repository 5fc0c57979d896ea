"""Writers: new tables, text lists and reports, each into a folder that must not exist yet.

Every writer refuses to write into the folder it read from and never deletes
anything; outputs go to fresh folders so a rerun after a lost executor or a
killed job cannot leave a half-overwritten input behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _norm(path: str) -> str:
    return path.rstrip("/")


def write_table(df: DataFrame, target: str, source: str | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet table at ``target`` (created; an existing target is an error)."""
    if source is not None and _norm(source) == _norm(target):
        raise ValueError("refusing to write a table over its own input")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_lines(df: DataFrame, col: str, target: str, partition_by: list[str] | None = None,
                max_records_per_file: int | None = None) -> str:
    """Write one text line per row of ``col`` (no header) into the new folder ``target``."""
    cols = [F.col(col).alias("value")] + [F.col(c) for c in (partition_by or [])]
    writer = df.select(*cols).write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(target)
    return target


def read_lines(spark: SparkSession, path: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Lines written by ``write_lines`` as (partition columns..., value)."""
    df = spark.read.text(path)
    return df.select(*(partition_cols or []), "value")
