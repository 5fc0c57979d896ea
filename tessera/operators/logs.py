"""Log-file selection and deposit-event routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.text import DEPOSIT_ACTIONS


def nth_log_per_stream(logs: DataFrame, rank: int = -2) -> DataFrame:
    """Per (dir, stream), the n-th oldest (n > 0) or |n|-th newest (n < 0) log by name.

    ``logs`` holds (dir, log_name); stream is the name before its first '.'.
    The rank is clamped per stream to the first or last log.  Log names per
    stream are few (one per day), so ranking them in a window is cheap.
    """
    if rank == 0:
        raise ValueError("rank must be a nonzero integer")
    named = logs.select("dir", "log_name").distinct().withColumn(
        "stream", F.substring_index("log_name", ".", 1)
    )
    order = F.col("log_name").asc() if rank > 0 else F.col("log_name").desc()
    w = Window.partitionBy("dir", "stream").orderBy(order)
    ranked = named.withColumn("rn", F.row_number().over(w)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("dir", "stream"))
    )
    return ranked.where(F.col("rn") == F.least(F.lit(abs(rank)), F.col("n"))).select("dir", "stream", "log_name")


def latest_per_key(events: DataFrame, key: str = "path") -> DataFrame:
    """The last event per key in (log_name, line_no) order, as a dict built in file order keeps it.

    A grouped ``max_by`` is a partial aggregation, so a hot key is combined on the
    map side instead of landing whole in one task.
    """
    order = F.struct("log_name", "line_no")
    return events.groupBy(key).agg(
        F.max_by(F.struct("log_name", "line_no", "action", "ts", "size"), order).alias("w")
    ).select(key, "w.log_name", "w.line_no", "w.action", "w.ts", "w.size")


def split_deposit_actions(events: DataFrame) -> DataFrame:
    """Events of the five file-system actions; repeated events stay."""
    return events.where(F.col("action").isin(DEPOSIT_ACTIONS)).select("log_name", "line_no", "action", "path", "ts")


def readme_deposits(events: DataFrame) -> DataFrame:
    """DEPOSIT events of files named exactly '00README'."""
    return events.where(
        (F.col("action") == "DEPOSIT") & (F.substring_index("path", "/", -1) == "00README")
    ).select("log_name", "line_no", "path")
