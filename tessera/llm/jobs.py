"""Corpus jobs over a folder of tables: each takes the session and the folder and returns a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, quality
from tessera.llm.embedding_dedup import link_vectors
from tessera.llm.licenses import scan_licenses
from tessera.llm.line_dedup import drop_repeated_lines
from tessera.llm.main_text import extract_main_text
from tessera.llm.mixing import mix_sources
from tessera.llm.similarity_join import link_similar
from tessera.llm.token_counts import count_tokens, shared_cache
from tessera.llm.tokenizers import tokenizer_file
from tessera.llm.url_filter import Rule, judge_urls
from tessera.llm.vector_search import search
from tessera.session import table

TOKENIZER = "byte_bpe_50k.json"
#: Texts that score below are of poor quality.
GOOD = 0.3
RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ids = bpe.encode(docs, tokenizer_file(TOKENIZER)).select("doc_id", "ids")
    return bpe.decode(ids, tokenizer_file(TOKENIZER)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(key: Column) -> Column:
    """A fifth of the documents, which no classifier learns from."""
    return F.crc32(key.cast("string")) % 5 == 0


def quality_network(docs: DataFrame, labels: DataFrame) -> quality.Network:
    return quality.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document as a classifier sees it, which learned from labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_network(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every twentieth vector."""
    return search(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens; texts counted by earlier runs are not encoded again."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file(TOKENIZER), shared_cache(spark))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return link_similar(table(spark, folder, "documents"), width=3, percent=90)


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a digest."""
    docs = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"), min_docs=10)
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), RULES).select("page_id", "host", "path", "rule", "verdict")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return link_vectors(table(spark, folder, "embeddings"), least=0.9)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents, with the license and how the wording differs."""
    return scan_licenses(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
