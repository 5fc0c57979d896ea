"""Jobs on what datasets and collections hold, and what they lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.operators import holdings
from tessera.operators.audit import files_under_rules, name_matches
from tessera.plans import inputs
from tessera.session import work_path
from tessera.sources.rules import read_rules_json


def dataset_holdings(spark: SparkSession, base: str) -> DataFrame:
    """Files, volume, share on tape and period of every dataset or collection record."""
    return holdings.dataset_holdings(inputs.file_docs(spark, base), inputs.record_map(spark, base))


def dataset_time_gaps(spark: SparkSession, base: str, days: int = 1) -> DataFrame:
    """Periods within each dataset's time span that none of its files covers."""
    return holdings.dataset_time_gaps(inputs.file_docs(spark, base), inputs.record_map(spark, base), days)


def variable_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Which datasets hold which measured variable."""
    return holdings.variable_inventory(inputs.file_docs(spark, base), inputs.record_map(spark, base))


def collection_gaps(spark: SparkSession, rules_path: str, listing: DataFrame, scenes: DataFrame, out_dir: str | None = None) -> DataFrame:
    """(namespace, group_name, path): files of each collection group that the scene catalogue lacks.

    The rules are read from a JSON file.  The paths are also written as text, one folder a group.
    """
    rules = read_rules_json(spark.read.text(rules_path, wholetext=True)).where(F.col("metadata_pattern").isNotNull())
    files = files_under_rules(listing.select("path").distinct(), rules)
    files = files.where(name_matches(F.substring_index("path", "/", -1), F.col("metadata_pattern")))
    indexed = scenes.select(F.col("file.path").alias("path"))
    target = out_dir or work_path(spark, "collection-gaps")
    sinks.write_table(files.select("namespace", "group_name", "path").distinct().join(indexed, "path", "left_anti"), f"{target}/gaps")
    gaps = sinks.read_table(spark, f"{target}/gaps").select("namespace", "group_name", "path")
    sinks.write_lines(gaps.hint("rebalance", "namespace", "group_name"), "path", f"{target}/paths", partition_by=["namespace", "group_name"])
    return gaps
