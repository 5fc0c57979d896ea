"""Load the catalogue tables and parsed side inputs from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.paths import doc_path
from tessera.session import table
from tessera.sources import text


def file_docs(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "file_docs")


def files_with_path(spark: SparkSession, base: str) -> DataFrame:
    """File documents that have a path, with ``path`` = directory + '/' + name."""
    return file_docs(spark, base).withColumn("path", doc_path()).where(F.col("path").isNotNull())


def dir_docs(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "dir_docs")


def scene_docs(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "scene_docs")


def doc_changes(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "doc_changes")


def spot_map(spark: SparkSession, base: str) -> DataFrame:
    return text.read_spot_map(table(spark, base, "spot_lines")).rows


def spot_map_parsed(spark: SparkSession, base: str) -> text.Parsed:
    return text.read_spot_map(table(spark, base, "spot_lines"))


def listed_paths(spark: SparkSession, base: str) -> DataFrame:
    return text.read_path_lists(table(spark, base, "path_lists"))


def manifests(spark: SparkSession, base: str) -> text.Parsed:
    return text.read_manifests(table(spark, base, "manifest_lines"), spot_map(spark, base))


def deposit_events(spark: SparkSession, base: str) -> text.Parsed:
    return text.read_deposit_logs(table(spark, base, "deposit_lines"))


def tape_files(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "tape_files")


def record_map(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "record_map")


def link_map(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "link_map")


def rule_config(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "rule_config")
