"""Change-batch jobs over a folder of tables: replace, upsert, delete, mixed batches, feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.functions.paths import doc_path, file_format
from tessera.operators import changes as ch
from tessera.plans import inputs
from tessera.schema import flatten_info, info_struct
from tessera.session import table, work_path
from tessera.sinks import parts


def replace_documents(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue after the batch's whole-document ('index') changes."""
    return flatten_info(ch.replace_documents(inputs.file_docs(spark, base), inputs.doc_changes(spark, base)))


def upsert_documents(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue after the batch's partial ('update') changes, absent ids inserted."""
    return flatten_info(ch.upsert_documents(inputs.file_docs(spark, base), inputs.doc_changes(spark, base)))


def delete_documents(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue without the ids the batch deletes."""
    return flatten_info(ch.delete_documents(inputs.file_docs(spark, base), inputs.doc_changes(spark, base)))


def change_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return ch.change_outcomes(inputs.file_docs(spark, base), inputs.doc_changes(spark, base))


def change_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Outcome counts of the batch; the failed changes are kept as a table beside it."""
    outcomes = change_outcomes(spark, base)
    target = out_dir or work_path(spark, "change-report")
    sinks.write_table(ch.failed_changes(outcomes), f"{target}/failed")
    return ch.change_report(outcomes)


def apply_change_batch(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole batch; write the new catalogue and the per-change outcomes; read it back.

    The new catalogue goes to a fresh folder, never over ``file_docs``.
    """
    files = inputs.file_docs(spark, base)
    batch = inputs.doc_changes(spark, base)
    target = out_dir or work_path(spark, "change-batch")
    sinks.write_table(ch.change_outcomes(files, batch), f"{target}/outcomes")
    sinks.write_table(ch.apply_changes(files, batch), f"{target}/catalog", source=f"{base}/file_docs.parquet")
    return flatten_info(sinks.read_table(spark, f"{target}/catalog"))


def tape_records(spark: SparkSession, base: str) -> DataFrame:
    """Incoming records keyed by path: distinct tape paths with their largest size."""
    return inputs.tape_files(spark, base).where(F.col("path").isNotNull()).groupBy("path").agg(
        F.max("size").alias("size")
    )


def _tape_doc(rows: DataFrame) -> Column:
    known = F.col("__known")
    new_doc = info_struct(
        name=F.substring_index("__key", "/", -1),
        directory=F.regexp_extract("__key", r"^(?s)(.*)/", 1),
        size=F.col("size"),
    )
    return F.when(known, info_struct(size=F.col("size"))).otherwise(new_doc)


def upsert_by_key(spark: SparkSession, base: str,
                  preprocess: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge tape-inventory sizes into the catalogue by path: known paths patched, new ones inserted."""
    files = inputs.file_docs(spark, base)
    merged = ch.upsert_by_key(files, tape_records(spark, base), doc_path(), "path", _tape_doc, preprocess)
    return flatten_info(merged)


def with_format_from_path(batch: DataFrame) -> DataFrame:
    """A batch transform: fill each patch's format from its key by the format rules."""
    return batch.withColumn("doc", F.col("doc").withField("format", file_format(F.col("__key"))))


def upsert_with_preprocess(spark: SparkSession, base: str) -> DataFrame:
    """Tape-size upsert by path whose batch first gets formats derived from the paths."""
    return upsert_by_key(spark, base, preprocess=with_format_from_path)


def write_catalog(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Persist ``file_docs`` as a new table and return it read back."""
    out = target or work_path(spark, "catalog")
    sinks.write_table(inputs.file_docs(spark, base), out, source=f"{base}/file_docs.parquet")
    return flatten_info(sinks.read_table(spark, out))


JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def action_lines(changes: DataFrame, index_name: str) -> DataFrame:
    """(seq, lines): per index, update or delete change, its header line and body line if any."""
    header = F.to_json(
        F.create_map(F.col("op"), F.struct(F.lit(index_name).alias("_index"), F.col("id").alias("_id")))
    )
    keep_nulls = JSON_OPTIONS
    drop_nulls = {**JSON_OPTIONS, "ignoreNullFields": "true"}
    index_body = F.to_json(F.struct(F.col("doc").alias("info")), keep_nulls)
    update_body = F.to_json(
        F.struct(F.struct(F.col("doc").alias("info")).alias("doc"), F.lit(True).alias("doc_as_upsert")), drop_nulls
    )
    body = F.when(F.col("op") == "index", index_body).when(F.col("op") == "update", update_body)
    known = changes.where(F.col("op").isin("index", "update", "delete"))
    return known.select("seq", F.filter(F.array(header, body), lambda x: x.isNotNull()).alias("lines"))


def change_feed(changes: DataFrame, index_name: str) -> DataFrame:
    """Bulk action lines (seq, line_no, line) for index, update and delete changes in seq order."""
    return action_lines(changes, index_name).select("seq", F.posexplode("lines").alias("pos", "line")).select(
        "seq", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def export_change_feed(spark: SparkSession, base: str, index_name: str = "files",
                       out_dir: str | None = None, actions_per_file: int = 800) -> DataFrame:
    """Render the batch as bulk JSON lines, written as text files of at most 800 actions each.

    Each action's lines are joined per row (no grouping); one sort by seq orders the files.
    """
    changes = inputs.doc_changes(spark, base)
    actions = action_lines(changes, index_name).select("seq", F.array_join("lines", "\n").alias("action"))
    target = out_dir or work_path(spark, "change-feed")
    sinks.write_lines(actions.orderBy("seq"), "action", target, max_records_per_file=actions_per_file)
    return change_feed(changes, index_name)


def load_documents(spark: SparkSession, json_path: str) -> DataFrame:
    """Catalogue documents from JSON lines {id, info} read with the declared schema."""
    from tessera.sources.documents import read_file_documents

    return flatten_info(read_file_documents(spark, json_path))


def load_scene_documents(spark: SparkSession, json_path: str) -> DataFrame:
    """Scene documents from JSON lines read with the declared scene schema."""
    from tessera.sources.documents import read_scene_documents

    return read_scene_documents(spark, json_path)


def scan_catalog(spark: SparkSession, base: str, loc: str = "on_disk") -> DataFrame:
    """Documents whose location is exactly ``loc``, projected to core fields."""
    files = table(spark, base, "file_docs")
    return files.where(F.col("info.location") == F.lit(loc)).select(
        "id", F.col("info.name").alias("name"), F.col("info.directory").alias("directory"),
        F.col("info.size").alias("size"), F.col("info.md5").alias("md5"),
    )


def update_stored_catalogue(spark: SparkSession, base: str, n: int = 2, out_dir: str | None = None) -> DataFrame:
    """Store the file catalogue in parts, apply the batch to the parts it touches, and report each part's changes."""
    root = parts.create_store(inputs.file_docs(spark, base), out_dir or work_path(spark, "stored-catalogue"), n)
    return parts.update_store(spark, root, inputs.doc_changes(spark, base), n)
