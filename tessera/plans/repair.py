"""Repair jobs over a folder of tables: locations from tape, checksums from manifests or hashing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.operators import files as live
from tessera.operators import repair
from tessera.plans import inputs
from tessera.schema import flatten_info
from tessera.session import bounded_broadcast, read_or_empty, work_path


def classify_tape_stage(spark: SparkSession, base: str) -> DataFrame:
    return repair.classify_tape_stage(inputs.tape_files(spark, base))


def set_location(spark: SparkSession, base: str) -> DataFrame:
    """Every tape path's location set on its document; unknown paths get stub documents."""
    locations = repair.classify_tape_stage(inputs.tape_files(spark, base))
    return flatten_info(repair.set_location(inputs.file_docs(spark, base), locations))


def sync_location(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per located path: unknown, changed or same; the updated catalogue and unknown list are written."""
    files = inputs.file_docs(spark, base)
    status = repair.location_status(files, repair.classify_tape_stage(inputs.tape_files(spark, base)))
    target = out_dir or work_path(spark, "sync-location")
    sinks.write_table(status, f"{target}/status")
    status = sinks.read_table(spark, f"{target}/status")
    sinks.write_table(repair.sync_location(files, status), f"{target}/catalog", source=f"{base}/file_docs.parquet")
    sinks.write_lines(status.where(F.col("status") == "unknown"), "path", f"{target}/unknown")
    return status


def set_scene_location(spark: SparkSession, base: str) -> DataFrame:
    """Every tape path's location set on the scene with its id; unknown ids get stub scenes."""
    locations = repair.classify_tape_stage(inputs.tape_files(spark, base))
    return repair.set_scene_location(inputs.scene_docs(spark, base), locations)


def sync_scene_location(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per located path: scenes updated or path unknown; the new scene catalogue and unknown list are written."""
    scenes = inputs.scene_docs(spark, base)
    status = repair.scene_location_status(scenes, repair.classify_tape_stage(inputs.tape_files(spark, base)))
    target = out_dir or work_path(spark, "sync-scene-location")
    sinks.write_table(status, f"{target}/status")
    status = sinks.read_table(spark, f"{target}/status")
    sinks.write_table(repair.sync_scene_location(scenes, status), f"{target}/catalog",
                      source=f"{base}/scene_docs.parquet")
    sinks.write_lines(status.where(F.col("status") == "unknown"), "path", f"{target}/unknown")
    return status


def build_level1_documents(spark: SparkSession, base: str) -> DataFrame:
    docs = repair.build_level1_documents(inputs.tape_files(spark, base), inputs.file_docs(spark, base),
                                         inputs.spot_map(spark, base))
    return flatten_info(docs)


def sync_tape_inventory(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Whole tape sync: writes the new catalogue, the rescan list and the changed count; returns the catalogue.

    The per-path status against the catalogue is computed once and written; the
    rescan list, the changed count and the new catalogue are derived from it.
    """
    files = inputs.file_docs(spark, base)
    target = out_dir or work_path(spark, "sync-tape")
    sinks.write_table(repair.tape_status(files, inputs.tape_files(spark, base)), f"{target}/status")
    status = sinks.read_table(spark, f"{target}/status")
    catalog, rescan = repair.sync_tape_inventory(files, status, inputs.spot_map(spark, base))
    sinks.write_lines(rescan, "path", f"{target}/rescan")
    changed = status.where(F.col("status") == "changed").groupBy().count().select(
        F.col("count").cast("bigint").alias("n_changed")
    )
    sinks.write_table(changed, f"{target}/changed")
    sinks.write_table(catalog, f"{target}/catalog", source=f"{base}/file_docs.parquet")
    return flatten_info(sinks.read_table(spark, f"{target}/catalog"))


def manifest_entries(spark: SparkSession, base: str) -> DataFrame:
    """One newest-manifest entry per path (longest spot root wins across spots)."""
    return repair.manifest_by_path(inputs.manifests(spark, base).rows, inputs.spot_map(spark, base))


def lookup_checksums(spark: SparkSession, base: str) -> DataFrame:
    return repair.lookup_checksums(inputs.files_with_path(spark, base), manifest_entries(spark, base))


def checksum_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return repair.checksum_mismatches(inputs.files_with_path(spark, base), manifest_entries(spark, base))


def _done_spots(spark: SparkSession, done_dir: str) -> DataFrame:
    return read_or_empty(spark, lambda: spark.read.text(f"{done_dir}/*"), "value string").withColumnRenamed("value", "spot")


PATCH = "spot string, id string, path string, old_md5 string, new_md5 string, written bigint"


def sync_checksums_resumable(spark: SparkSession, base: str, out_dir: str, waves: int = 1) -> DataFrame:
    """Checksum repair that restarts where it stopped.

    Pending spots are split into ``waves`` by hash.  Each wave writes the md5
    patches of its spots' mismatching documents to a new folder, and only after
    that write commits are the wave's spots appended to ``<out_dir>/done``.  A
    rerun on the same ``out_dir`` skips done spots.  A run that ends between the
    two writes leaves patches that the rerun writes again; of several for one
    document the newest counts.  Finally every patch is applied once and the new
    catalogue is written beside them and read back.  Manifest lines that do not
    parse are written to ``<out_dir>/rejects-*``.
    """
    files = inputs.file_docs(spark, base)
    parsed = inputs.manifests(spark, base)
    sinks.write_table(parsed.rejects, f"{out_dir}/rejects-{uuid.uuid4().hex[:8]}")
    entries = repair.manifest_by_path(parsed.rows, inputs.spot_map(spark, base))
    with_path = files.select("id", "info").withColumn("path", F.concat("info.directory", F.lit("/"), "info.name"))
    mismatches = repair.checksum_mismatches(with_path, entries, keep=("spot",))
    pending = repair.pending_spots(inputs.spot_map(spark, base), _done_spots(spark, f"{out_dir}/done"))
    for wave in range(waves):
        spots = pending.where(F.pmod(F.xxhash64("spot"), F.lit(waves)) == wave).select("spot")
        if spots.isEmpty():
            continue
        patch = mismatches.join(bounded_broadcast(spots), "spot", "left_semi").select("spot", "id", "path", "old_md5", "new_md5", F.unix_micros(F.current_timestamp()).alias("written"))
        sinks.write_table(patch, f"{out_dir}/patches/{uuid.uuid4().hex}")
        sinks.write_lines(spots, "spot", f"{out_dir}/done/{uuid.uuid4().hex}")
    patches = read_or_empty(spark, lambda: spark.read.schema(PATCH).parquet(f"{out_dir}/patches/*"), PATCH)
    newest = patches.groupBy("id").agg(F.max_by("new_md5", "written").alias("new_md5"))
    catalog = repair.sync_checksums(files, newest)
    target = f"{out_dir}/catalog-{uuid.uuid4().hex[:8]}"
    sinks.write_table(catalog, target, source=f"{base}/file_docs.parquet")
    return sinks.read_table(spark, target)


def sync_checksums(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue with every md5 that differs from the newest manifest overwritten."""
    return flatten_info(sync_checksums_resumable(spark, base, out_dir or work_path(spark, "sync-checksums")))


def checksum_worklist(spark: SparkSession, base: str) -> DataFrame:
    return repair.checksum_worklist(inputs.file_docs(spark, base))


def compute_checksums(spark: SparkSession, base: str) -> DataFrame:
    """MD5 of every distinct listed archive file as found on this file system; '' when absent."""
    return live.compute_checksums(inputs.listed_paths(spark, base))


def fill_checksums(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Hash the worklist's files, store the good hashes in a new catalogue, return the hash results."""
    files = inputs.file_docs(spark, base)
    work = repair.checksum_worklist(files)
    hashed = live.compute_checksums(work.select("path")).join(work, "path")
    target = out_dir or work_path(spark, "fill-checksums")
    sinks.write_table(hashed, f"{target}/hashes")
    hashes = sinks.read_table(spark, f"{target}/hashes")
    sinks.write_table(repair.store_checksums(files, hashes), f"{target}/catalog", source=f"{base}/file_docs.parquet")
    return hashes.select("id", "path", "md5", "error")


def scan_file_tree(spark: SparkSession, roots: DataFrame) -> DataFrame:
    """Every file below the given roots on the live file system, following links."""
    return live.scan_file_tree(roots)


def pending_spots(spark: SparkSession, base: str, done: list[str] | None = None) -> DataFrame:
    """Map spots not in ``done``, the spots an earlier run already completed."""
    done_df = spark.createDataFrame([(d,) for d in (done or [])], "spot string")
    return repair.pending_spots(inputs.spot_map(spark, base), done_df)

