"""Catalogue documents stored as JSON lines, read with the declared nested schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import instant
from tessera.schema import INFO_TYPE, SCENE_DOC_DDL

# Times are read as text first: the string-to-timestamp cast accepts partial
# dates ('2024', '2024-05', '2024-05-01') and zone offsets, and gives NULL otherwise.
_TEMPORAL = "temporal:struct<start_time:timestamp,end_time:timestamp>"
_RAW_TEMPORAL = "temporal:struct<start_time:string,end_time:string>"
_RAW_INFO = INFO_TYPE.replace(_TEMPORAL, _RAW_TEMPORAL)
_RAW_SCENE = SCENE_DOC_DDL.replace(_TEMPORAL.replace(":", " ", 1), _RAW_TEMPORAL.replace(":", " ", 1))


def typed_temporal(temporal: Column) -> Column:
    """A (start_time, end_time) struct of text cast to timestamps; partial dates start their period."""
    return F.when(
        temporal.isNotNull(),
        F.struct(
            instant(temporal["start_time"], partial=True).alias("start_time"),
            instant(temporal["end_time"], partial=True).alias("end_time"),
        ),
    )


def read_file_documents(spark: SparkSession, path: str) -> DataFrame:
    """(id, info) from JSON lines; partial dates become the first instant of their period in UTC."""
    raw = spark.read.schema(f"id string, info {_RAW_INFO}").json(path)
    typed = typed_temporal(F.col("info.temporal"))
    return raw.select("id", F.when(F.col("info").isNotNull(), F.col("info").withField("temporal", typed)).alias("info"))


def read_scene_documents(spark: SparkSession, path: str) -> DataFrame:
    """Scene documents from JSON lines with the scene schema; times typed as for file documents."""
    raw = spark.read.schema(_RAW_SCENE).json(path)
    return raw.withColumn("temporal", typed_temporal(F.col("temporal")))
