"""Token counts of documents, kept in a cache keyed by content and tokenizer version."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokenizers import counter, published
from tessera.session import ensure_checkpoint_dir, work_path

CACHE = "content string, tokenizer string, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str | None = None, text: str = "text",
                 normalised: Column | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` and ``n_tokens`` of every whole text.

    Each text is known by the SHA-256 of its normalised content, and the tokenizer by the
    SHA-256 of its file.  Texts whose pair of digests is in the cache at ``cache_path`` are
    not encoded.  The others are reduced to one copy each, before they are shuffled, then
    encoded and appended to the cache, from which all documents take their counts.

    ``cache_path`` is a folder of Parquet files that grows from run to run; without one,
    the run has a new cache of its own.  Two runs that append at the same time may both
    store a count; readers take one of them.  ``normalised`` must keep the number of
    tokens; by default it only replaces null by the empty text, which has no tokens.

    Repeated rows are counted once and all returned.  Columns of ``docs`` named n_bytes or
    n_tokens are replaced.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    data, version = published(spark, tokenizer_path)
    content = F.coalesce(F.col(text), F.lit("")) if normalised is None else normalised
    cache_path = cache_path or work_path(spark, "token-counts")

    texts = docs.select(F.sha2(content, 256).alias("content"), content.alias("text"))
    if (known := read_cache(spark, cache_path)) is not None:
        texts = texts.join(known.where(F.col("tokenizer") == version), "content", "left_anti")
    misses = texts.groupBy("content").agg(F.first("text").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(data.value)
        for batch in batches:
            counts = [count(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    counted = misses.mapInArrow(encode, "content string, n_tokens long")
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)

    stored = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
    stored = stored.groupBy(F.col("content").alias("__content")).agg(F.first("n_tokens").alias("n_tokens"))
    keyed = docs.drop("n_bytes", "n_tokens").withColumns({
        "__content": F.sha2(content, 256), "n_bytes": F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long")})
    return keyed.join(stored, "__content", "left").drop("__content")


def shared_cache(spark: SparkSession) -> str:
    """A cache that sessions have in common: a folder beside their own ones under ``spark.checkpoint.dir``.

    Where that is not set, the cache lasts as long as the session's own checkpoint folder.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/token-counts"


def read_cache(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored counts, or None before the first run; any other failure to read them is raised."""
    try:
        return spark.read.schema(CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
