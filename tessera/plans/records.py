"""Directory-record jobs over a folder of tables: lookups, tagging, moves and README text.

Jobs that act on one record take its URL; by default that is the URL carried
by the most directory rows (ties to the smallest), found by an aggregation over
``dir_docs``, and the record's path and title come from ``record_map``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.functions.paths import strip_trailing_slashes
from tessera.operators import records
from tessera.plans import inputs
from tessera.session import work_path

DIR_OUTPUT = ["id", "path", "archive_path", "title", "url", "record_type"]


class Record(NamedTuple):
    """A catalogue record; path and title are None when no mapped path carries the URL."""

    url: str
    path: str | None
    title: str | None


def busiest_url(dirs: DataFrame) -> str | None:
    """The URL carried by the most directory rows, ties to the smallest."""
    row = (
        dirs.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("url")).limit(1).collect()
    )
    return row[0]["url"] if row else None


def record_of(records_df: DataFrame, url: str) -> Record:
    """The record of ``url``: its longest mapped path (ties to the greatest) and that row's title."""
    row = (
        records_df.where(F.col("url") == F.lit(url))
        .select(strip_trailing_slashes("path").alias("path"), "title")
        .orderBy(F.desc(F.length("path")), F.desc("path")).limit(1).collect()
    )
    if not row:
        return Record(url, None, None)
    return Record(url, row[0]["path"], row[0]["title"] or "")


def chosen_record(spark: SparkSession, base: str, url: str | None = None) -> Record:
    """The record of ``url``, by default of the URL that most directories carry."""
    if url is None:
        url = busiest_url(inputs.dir_docs(spark, base)) or ""
    return record_of(inputs.record_map(spark, base), url)


def given(value: str | None, record: Record, field: str) -> str:
    """``value``, or the record's own field; a record without a mapped path has none and raises."""
    if value is None:
        value = getattr(record, field)
    if value is None:
        raise ValueError(f"no mapped path carries the record {record.url!r}: give its {field}")
    return value


def lookup_records(spark: SparkSession, base: str) -> DataFrame:
    return records.lookup_records(inputs.dir_docs(spark, base), inputs.record_map(spark, base))


def dirs_by_record(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    dirs = inputs.dir_docs(spark, base)
    return records.dirs_by_record(dirs, url if url is not None else busiest_url(dirs) or "")


def dirs_in_subtree(spark: SparkSession, base: str, root: str | None = None, field: str = "archive_path") -> DataFrame:
    """Rows at or below ``root`` (default: the busiest record's path)."""
    r = root if root is not None else given(None, chosen_record(spark, base), "path")
    return records.dirs_in_subtree(inputs.dir_docs(spark, base), r, field)


def vacated_dirs(spark: SparkSession, base: str, url: str | None = None, new_path: str | None = None) -> DataFrame:
    rec = chosen_record(spark, base, url)
    return records.vacated_dirs(inputs.dir_docs(spark, base), rec.url, given(new_path, rec, "path"))


def retitle_record(spark: SparkSession, base: str, url: str | None = None, title: str | None = None) -> DataFrame:
    """Rows carrying the record get a new title (default: the mapped title, quoted)."""
    rec = chosen_record(spark, base, url)
    new_title = title if title is not None else f'"{given(None, rec, "title")}" (revised)'
    return records.retitle_record(inputs.dir_docs(spark, base), rec.url, new_title).select(*DIR_OUTPUT)


def clear_record(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    dirs = inputs.dir_docs(spark, base)
    return records.clear_record(dirs, url if url is not None else busiest_url(dirs) or "").select(*DIR_OUTPUT)


def delete_by_record(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    dirs = inputs.dir_docs(spark, base)
    return records.delete_by_record(dirs, url if url is not None else busiest_url(dirs) or "").select(*DIR_OUTPUT)


def untitled_dirs(dirs: DataFrame) -> DataFrame:
    """Directory paths whose record title is missing or empty: the default tagging worklist."""
    return dirs.where(F.col("title").isNull() | (F.col("title") == "")).select("path")


def tag_collection(spark: SparkSession, base: str, paths: DataFrame | None = None) -> DataFrame:
    """Store looked-up records on the listed paths (default: every directory lacking a title)."""
    dirs = inputs.dir_docs(spark, base)
    wanted = paths if paths is not None else untitled_dirs(dirs)
    return records.tag_collection(dirs, inputs.record_map(spark, base), wanted).select(*DIR_OUTPUT)


def backfill_ancestors(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    p = path if path is not None else given(None, chosen_record(spark, base), "path")
    return records.backfill_ancestors(inputs.dir_docs(spark, base), inputs.record_map(spark, base), p).select(
        *DIR_OUTPUT
    )


def tag_dataset(spark: SparkSession, base: str, url: str | None = None, path: str | None = None,
                title: str | None = None, record_type: str = "dataset") -> DataFrame:
    rec = chosen_record(spark, base, url)
    out = records.tag_dataset(
        inputs.dir_docs(spark, base), inputs.record_map(spark, base), rec.url,
        given(path, rec, "path"), given(title, rec, "title"), record_type,
    )
    return out.select(*DIR_OUTPUT)


def move_record(spark: SparkSession, base: str, url: str | None = None, new_path: str | None = None,
                title: str | None = None, record_type: str = "dataset", out_dir: str | None = None) -> DataFrame:
    """Move a record to its mapped path; every change lands in one write, read back."""
    rec = chosen_record(spark, base, url)
    moved = records.move_record(
        inputs.dir_docs(spark, base), inputs.record_map(spark, base), rec.url,
        given(new_path, rec, "path"), given(title, rec, "title"), record_type,
    )
    target = out_dir or work_path(spark, "move-record")
    sinks.write_table(moved, target, source=f"{base}/dir_docs.parquet")
    return sinks.read_table(spark, target).select(*DIR_OUTPUT)


def attach_readmes(spark: SparkSession, base: str) -> DataFrame:
    """README text from deposited 00README files stored on their directories."""
    contents = records.readme_contents(inputs.deposit_events(spark, base).rows)
    return records.attach_readmes(inputs.dir_docs(spark, base), contents).select("id", "path", "readme")
