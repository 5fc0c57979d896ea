"""The lives of every file, from deposit over rewrites to removal, as the deposit logs tell them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import read_or_empty
from tessera.sources.text import read_deposit_logs
from tessera.streaming.deposits import EVENT_ORDER, FILE_ACTIONS, is_committed, process_landed

EVENTS = "ts timestamp, path string, action string, size bigint, log_name string, line_no bigint"


def lives(events: DataFrame) -> DataFrame:
    """One row for every life of a file (path, life, deposited_at, removed_at, n_deposits, size).

    Events of a path are ordered by time, log and line; of events equal in time, action and size
    the first counts.  A removal ends the life that deposits opened, or is one by itself, so an
    event's life is known from the number of removals before it.
    """
    order = F.struct(*EVENT_ORDER)
    single = events.groupBy("path", "ts", "action", "size").agg(F.min(order).alias("at"))
    deposit = F.col("action") == "DEPOSIT"
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    numbered = single.withColumn("life", 1 + F.coalesce(F.count_if(~deposit).over(before), F.lit(0)))
    return numbered.groupBy("path", "life").agg(
        F.min(F.when(deposit, F.col("ts"))).alias("deposited_at"), F.max(F.when(~deposit, F.col("ts"))).alias("removed_at"),
        F.count_if(deposit).alias("n_deposits"), F.max_by("size", F.when(deposit, F.col("at"))).alias("size"))


def record_landed(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Store the file events of every log file in ``landing`` that wasn't stored yet, and stop.

    ``out_dir`` and ``checkpoint`` are shared folders kept across runs.  A replayed batch finds its
    events stored.  Lines that do not parse go to ``<out_dir>/rejects``.
    """

    def write(batch: DataFrame, number: int) -> None:
        if is_committed(batch.sparkSession, f"{out_dir}/events/batch={number}"):
            return
        parsed = read_deposit_logs(batch)
        parsed.rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={number}")
        events = parsed.rows.where(F.col("action").isin(FILE_ACTIONS)).drop("message")
        events.write.mode("overwrite").parquet(f"{out_dir}/events/batch={number}")

    process_landed(spark, landing, write, checkpoint, files_per_batch)


def file_lives(spark: SparkSession, out_dir: str) -> DataFrame:
    """All lives by the events stored so far; a late log corrects earlier ones."""
    return lives(read_or_empty(spark, lambda: spark.read.schema(EVENTS).parquet(f"{out_dir}/events"), EVENTS))
