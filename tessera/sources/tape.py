"""Tape-inventory JSON documents in their two forms.

Full form: ``{"files": [{"path": ..., "size": ..., "stage": ...}, ...]}``.
Batch form: ``{"<path>": <size>, ...}`` listing files on tape only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FULL_TYPE = "struct<files:array<struct<path:string,size:bigint,stage:string>>>"
BATCH_TYPE = "map<string,bigint>"


def read_tape_documents(spark: SparkSession, path: str) -> DataFrame:
    """(source, path, size, stage), one row per entry of every document under ``path``.

    Each document is one JSON value per line.  A document with a ``files`` list is
    the full form; any other object is the batch form (stage NULL).  Parsing is
    done per line inside the JVM, so documents spread over all tasks.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    full = F.from_json("value", FULL_TYPE)
    is_full = F.get_json_object("value", "$.files").isNotNull()
    full_rows = lines.where(is_full).select(F.explode(full["files"]).alias("f")).select(
        F.lit("full").alias("source"), "f.path", "f.size", "f.stage"
    )
    batch_rows = batch_entries(lines.where(~is_full)).select(
        F.lit("batch").alias("source"), "path", "size", F.lit(None).cast("string").alias("stage")
    )
    return full_rows.unionByName(batch_rows)


# A "key": value member of a batch document; the key is JSON string text.  The
# quantifiers never give back, so keys of any length match without recursion.
_MEMBER_KEY = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"\s*:\s*(?:-?[0-9]+|null)'
_MEMBER_VALUE = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"\s*:\s*(-?[0-9]+|null)'


def batch_entries(docs: DataFrame, col: str = "value") -> DataFrame:
    """(path, size) of batch documents; a path repeated within one document keeps its last size.

    Members are taken in document order with regular expressions (a JSON map parse
    would reject repeated keys), keys are unescaped by the JSON parser, and the
    last member per (document, path) wins in a partial aggregation.
    """
    keyed = docs.select(
        F.monotonically_increasing_id().alias("__doc"),
        F.regexp_extract_all(col, F.lit(_MEMBER_KEY), 1).alias("__k"),
        F.regexp_extract_all(col, F.lit(_MEMBER_VALUE), 1).alias("__v"),
    )
    members = keyed.select("__doc", F.posexplode(F.arrays_zip("__k", "__v")).alias("__pos", "__m"))
    decoded = members.select(
        "__doc", "__pos",
        F.get(F.from_json(F.concat(F.lit('["'), F.col("__m.__k"), F.lit('"]')), "array<string>"), 0).alias("path"),
        F.col("__m.__v").try_cast("bigint").alias("size"),
    )
    return decoded.groupBy("__doc", "path").agg(F.max_by("size", "__pos").alias("size")).select("path", "size")
