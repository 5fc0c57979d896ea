"""Daily deposits and removals per storage spot, kept up to date as deposit logs arrive.

Events are stored by the day they happened on.  Each batch adds its own and then counts the days
it touched anew, over all events stored for them.  So a late event lands on its own day, an event
that several logs hold counts once, and the result depends neither on batches nor on their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.hierarchy import assign_spot
from tessera.session import read_or_empty
from tessera.sources.text import read_deposit_logs
from tessera.streaming.deposits import FILE_ACTIONS, is_committed, process_landed

EVENT = ["ts", "path", "action", "size"]
COUNTS = "day date, spot string, n_deposited bigint, bytes_deposited bigint, n_removed bigint"


def count_events(events: DataFrame, spot_map: DataFrame) -> DataFrame:
    """(day, spot, n_deposited, bytes_deposited, n_removed) of events (day, ts, path, action, size); equal ones count once."""
    deposited = F.col("action") == "DEPOSIT"
    owned = assign_spot(events.dropDuplicates(["day", *EVENT]), spot_map)
    return owned.groupBy("day", "spot").agg(
        F.count_if(deposited).alias("n_deposited"),
        F.sum(F.when(deposited, F.coalesce("size", F.lit(0))).otherwise(0)).alias("bytes_deposited"),
        F.count_if(~deposited).alias("n_removed"))


def count_landed(spark: SparkSession, landing: str, spot_map: DataFrame, out_dir: str, checkpoint: str,
                 files_per_batch: int | None = None) -> None:
    """Count the events of every log file in ``landing`` that wasn't counted yet, and stop.

    ``out_dir`` and ``checkpoint`` are shared folders kept across runs.  The counts of a batch are
    written last; a batch that is replayed before that does all its writes again, and one that is
    replayed later does none.  Lines that do not parse go to ``<out_dir>/rejects``.
    """

    def write(batch: DataFrame, number: int) -> None:
        session, part = batch.sparkSession, f"batch={number}"
        if is_committed(session, f"{out_dir}/counts/{part}"):
            return
        parsed = read_deposit_logs(batch)
        parsed.rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/{part}")
        events = parsed.rows.where(F.col("action").isin(FILE_ACTIONS)).select(F.to_date("ts").alias("day"), *EVENT).distinct()
        events.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/events/{part}")
        schema = "ts timestamp, path string, action string, size bigint, day date"
        days = read_or_empty(session, lambda: session.read.schema(schema).parquet(f"{out_dir}/events/{part}"), schema).select("day").distinct()
        touched = [r["day"] for r in days.collect()]
        stored = session.read.schema(f"{schema}, batch int").parquet(f"{out_dir}/events").where(F.col("day").isin(touched))
        count_events(stored, spot_map).write.mode("overwrite").parquet(f"{out_dir}/counts/{part}")

    process_landed(spark, landing, write, checkpoint, files_per_batch)


def daily_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts of every day, each from the batch that counted it last."""
    schema = f"{COUNTS}, batch int"
    counts = read_or_empty(spark, lambda: spark.read.schema(schema).parquet(f"{out_dir}/counts"), schema)
    last = counts.groupBy("day").agg(F.max("batch").alias("batch"))
    return counts.join(last, ["day", "batch"], "left_semi").drop("batch")
