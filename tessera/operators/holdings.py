"""What each dataset or collection record holds: files, volume, periods, gaps and variables.

Files are combined per directory before their record is looked up, so the rows that meet the record
table grow with directories, not with files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.hierarchy import with_deepest_owner
from tessera.operators.records import normalise_records

DAY = 86_400_000_000  # microseconds


def usable_records(records: DataFrame) -> DataFrame:
    """(root, url, title) of every record path; url and title are NULL where the record has no title or no URL."""
    usable = (F.col("title") != "") & F.col("url").isNotNull()
    return normalise_records(records).select(
        F.col("path").alias("root"), *[F.when(usable, F.col(c)).alias(c) for c in ("url", "title")])


def with_record_url(rows: DataFrame, records: DataFrame) -> DataFrame:
    """``rows`` with the url of the record nearest to their ``directory``; NULL if there is none or it is not usable."""
    return with_deepest_owner(rows, "directory", usable_records(records).select("root", "url"), "root").drop("root")


def dataset_holdings(files: DataFrame, records: DataFrame) -> DataFrame:
    """(url, title, n_files, bytes, bytes_on_tape, start_time, end_time) per record, also without files.

    Files without a usable record form a row of their own, with url NULL.
    """
    size = F.coalesce("info.size", F.lit(0))
    held = files.groupBy(F.col("info.directory").alias("directory")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum(size).alias("bytes"),
        F.sum(F.when(F.col("info.location") == "on_tape", size).otherwise(0)).alias("bytes_on_tape"),
        F.min("info.temporal.start_time").alias("start_time"), F.max("info.temporal.end_time").alias("end_time"))
    titles = usable_records(records).where(F.col("url").isNotNull()).select("url", "title")
    nobody = files.sparkSession.createDataFrame([(None, None)], "url string, title string")
    rows = with_record_url(held, records).unionByName(titles.unionByName(nobody), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_files", "bytes", "bytes_on_tape")]
    return rows.groupBy("url").agg(
        F.max("title").alias("title"), *sums, F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"))


def variable_inventory(files: DataFrame, records: DataFrame) -> DataFrame:
    """(url, variable, n_files, bytes, start_time, end_time): which record holds which measured variable.

    A variable is the text that a file's phenomenon has for searches; a file that names it several
    times counts once.
    """
    names = F.array_distinct(F.transform("info.phenomena", lambda p: p["agg_string"]))
    rows = files.select(
        F.col("info.directory").alias("directory"), F.explode(names).alias("variable"), F.coalesce("info.size", F.lit(0)).alias("bytes"),
        F.col("info.temporal.start_time").alias("start_time"), F.col("info.temporal.end_time").alias("end_time"))

    def summed(df: DataFrame, place: str, n: str) -> DataFrame:
        return df.groupBy(place, "variable").agg(
            F.sum(n).alias("n_files"), F.sum("bytes").alias("bytes"), F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"))

    held = summed(rows.where(F.col("variable").isNotNull()).withColumn("one", F.lit(1)), "directory", "one")
    return summed(with_record_url(held, records), "url", "n_files")


def dataset_time_gaps(files: DataFrame, records: DataFrame, days: int = 1, bucket_days: int = 30) -> DataFrame:
    """(url, gap_start, gap_end): periods longer than ``days`` within a record's time span that no file covers.

    A file covers the time from its start to its end, or only its start if the end is missing or
    earlier.  A record may hold a large share of all files, so its periods are ordered within
    buckets of ``bucket_days``, and only the latest end of each bucket is carried to those after it.
    """
    start, end = F.col("info.temporal.start_time"), F.col("info.temporal.end_time")
    covered = files.where(start.isNotNull()).groupBy(F.col("info.directory").alias("directory"), start.alias("start")).agg(
        F.max(F.greatest(end, start)).alias("end"))
    covered = with_record_url(covered, records).where(F.col("url").isNotNull()).groupBy("url", "start").agg(F.max("end").alias("end"))
    covered = covered.withColumn("bucket", F.floor(F.unix_micros("start") / (bucket_days * DAY)))

    before = (Window.unboundedPreceding, -1)
    latest = covered.groupBy("url", "bucket").agg(F.max("end").alias("latest"))
    earlier = F.max("latest").over(Window.partitionBy("url").orderBy("bucket").rowsBetween(*before))
    carried = latest.select("url", "bucket", earlier.alias("carried"))
    within = F.max("end").over(Window.partitionBy("url", "bucket").orderBy("start").rowsBetween(*before))
    rows = covered.withColumn("within", within).join(carried, ["url", "bucket"])
    last = F.greatest("within", "carried")
    return rows.select("url", last.alias("gap_start"), F.col("start").alias("gap_end")).where(
        F.unix_micros("gap_end") - F.unix_micros("gap_start") > days * DAY)
