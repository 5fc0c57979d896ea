"""Log jobs over a folder of tables: log selection and deposit-event routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.operators import logs
from tessera.plans import inputs
from tessera.session import table, work_path


def log_files(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (dir, log_name): 'deposit' for deposit logs, the spot for manifests."""
    deposits = table(spark, base, "deposit_lines").select(F.lit("deposit").alias("dir"), "log_name")
    manifests = table(spark, base, "manifest_lines").select(F.col("spot").alias("dir"), "log_name")
    return deposits.unionByName(manifests).distinct()


def nth_log_per_stream(spark: SparkSession, base: str, rank: int = -2) -> DataFrame:
    return logs.nth_log_per_stream(log_files(spark, base), rank)


def latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    return logs.latest_per_key(inputs.deposit_events(spark, base).rows)


def split_deposit_actions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Events of the five file-system actions, written partitioned by action and read back."""
    routed = logs.split_deposit_actions(inputs.deposit_events(spark, base).rows)
    target = out_dir or work_path(spark, "deposit-actions")
    sinks.write_table(routed, target, partition_by=["action"])
    return sinks.read_table(spark, target).select("log_name", "line_no", "action", "path", "ts")


def readme_deposits(spark: SparkSession, base: str) -> DataFrame:
    return logs.readme_deposits(inputs.deposit_events(spark, base).rows)


def deposit_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Deposit log lines that are not events, with the reason."""
    return inputs.deposit_events(spark, base).rejects
