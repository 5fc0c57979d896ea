"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, jobs, quality
from tessera.llm.frames import numbered, stored
from tessera.llm.line_dedup import drop_repeated_lines
from tessera.llm.mixing import draw_mixture
from tessera.llm.similarity_join import link_similar
from tessera.llm.tokenizers import tokenizer_file
from tessera.session import short_batches, table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    network = jobs.quality_network(docs, table(spark, folder, "labels"))
    return quality.score(docs, network).where(F.col("score") >= jobs.GOOD).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten or more documents share, and those of over 50 words that two share, but for the first of each."""
    kept = drop_repeated_lines(docs, min_docs=10, keep_first=True, long_words=50).select(docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest key, if any has one."""
    rows = numbered(docs)  # keys can be missing or repeated
    groups = link_similar(rows, width=5, percent=80, key="__row").select("__row", "component_id")
    groups = stored(groups.join(rows.select("__row", "doc_id"), "__row"), "near-copies")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first"))
    copies = groups.join(first.select("first.__row"), "__row", "left_anti").select("__row")
    return rows.join(copies, "__row", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that sources get their target weights."""
    return draw_mixture(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers."""
    return bpe.encode(docs, tokenizer_file(jobs.TOKENIZER)).select("doc_id", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality", good_documents),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("mixture", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; each is stored before the next begins."""
    docs = table(spark, folder, "documents")
    with short_batches(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
