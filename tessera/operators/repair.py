"""Repair jobs: storage locations from the tape inventory, checksums from manifests or hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.paths import base_name, doc_path, file_format, path_id
from tessera.operators import changes as ch
from tessera.operators.hierarchy import assign_spot
from tessera.schema import info_struct
from tessera.session import bounded_broadcast


def classify_tape_stage(tape: DataFrame) -> DataFrame:
    """(path, location) per distinct path: D or R -> on_disk (wins), T -> on_tape, others dropped."""
    stage = F.col("stage")
    loc = F.when(stage == "T", F.lit("on_tape")).when(stage.isin("D", "R"), F.lit("on_disk"))
    kept = tape.where(F.col("path").isNotNull()).select("path", loc.alias("location")).where(F.col("location").isNotNull())
    return kept.groupBy("path").agg(
        F.when(F.max(F.col("location") == "on_disk"), F.lit("on_disk")).otherwise(F.lit("on_tape")).alias("location")
    )


def set_location(files: DataFrame, locations: DataFrame) -> DataFrame:
    """Set info.location for every located path, creating stub documents for unknown paths."""
    return ch.set_field(files, locations.select(path_id("path").alias("id"), F.col("location").alias("value")), "location", insert=True)


def location_status(files: DataFrame, locations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(path, id, status, old_location, new_location, *keep): unknown, changed or same per located path.

    ``keep`` names further columns of ``locations`` to carry along.
    """
    located = locations.withColumn("id", path_id("path"))
    stored = files.select("id", F.col("info.location").alias("old_location"), F.lit(True).alias("__known"))
    joined = located.join(stored, "id", "left")
    status = (
        F.when(F.col("__known").isNull(), F.lit("unknown"))
        .when(~F.col("old_location").eqNullSafe(F.col("location")), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        "path", "id", status.alias("status"), "old_location", F.col("location").alias("new_location"), *keep
    )


def sync_location(files: DataFrame, status: DataFrame) -> DataFrame:
    """The catalogue with changed locations applied to existing documents only."""
    changed = status.where(F.col("status") == "changed").select("id", F.col("new_location").alias("value"))
    return ch.set_field(files, changed, "location")


def _with_file_location(file_col: Column, file_type, location: Column) -> Column:
    """A scene's ``file`` struct with ``location`` set; a NULL struct becomes one holding only it."""
    stub = F.struct(*[
        (location if f.name == "location" else F.lit(None)).cast(f.dataType).alias(f.name) for f in file_type.fields
    ])
    return F.when(file_col.isNull(), stub).otherwise(file_col.withField("location", location))


def set_scene_location(scenes: DataFrame, locations: DataFrame) -> DataFrame:
    """Scenes with ``file.location`` set for every located path, by id = SHA-1(path).

    An unknown id gets a stub scene holding only its id and the location.  The
    located paths meet the scene catalogue in one merge on id.
    """
    file_type = scenes.schema["file"].dataType
    located = locations.select(path_id("path").alias("id"), F.col("location").alias("__loc"))
    joined = ch.merge_by_id(scenes, located)
    loc = F.col("__loc")
    new_file = F.when(loc.isNotNull(), _with_file_location(F.col("file"), file_type, loc)).otherwise(F.col("file"))
    return joined.select(*[new_file.alias(c) if c == "file" else F.col(c) for c in scenes.columns])


def scene_location_status(scenes: DataFrame, locations: DataFrame) -> DataFrame:
    """(path, status, n_scenes, new_location) per located path, scenes matched on exact ``file.path``.

    Every scene carrying the path counts as updated, whatever its stored
    location; a path no scene carries is 'unknown'.  Scene paths are counted
    with a map-side-combined aggregation before the join.
    """
    per_path = scenes.where(F.col("file.path").isNotNull()).groupBy(F.col("file.path").alias("path")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    joined = locations.select("path", "location").join(per_path, "path", "left")
    n = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    status = F.when(n > 0, F.lit("updated")).otherwise(F.lit("unknown"))
    return joined.select("path", status.alias("status"), n.alias("n_scenes"), F.col("location").alias("new_location"))


def sync_scene_location(scenes: DataFrame, status: DataFrame) -> DataFrame:
    """The scene catalogue with ``file.location`` set on every scene of an updated path; nothing inserted."""
    updates = status.where(F.col("status") == "updated").select(
        F.col("path").alias("__path"), F.col("new_location").alias("__loc")
    )
    file_type = scenes.schema["file"].dataType
    joined = scenes.withColumn("__path", F.col("file.path")).join(bounded_broadcast(updates), "__path", "left")
    loc = F.col("__loc")
    new_file = F.when(loc.isNotNull(), _with_file_location(F.col("file"), file_type, loc)).otherwise(F.col("file"))
    return joined.select(*[new_file.alias(c) if c == "file" else F.col(c) for c in scenes.columns])


def tape_summary(tape: DataFrame) -> DataFrame:
    """(path, location, tape_size) per distinct tape path with a known stage.

    on_disk when any row is D or R, else on_tape when any is T; tape_size is the
    largest size among the T rows.  One map-side-combined aggregation.
    """
    stage = F.col("stage")
    per_path = tape.where(F.col("path").isNotNull() & stage.isin("T", "D", "R")).groupBy("path").agg(
        F.max(F.when(stage == "T", F.col("size"))).alias("tape_size"),
        F.max(stage.isin("D", "R")).alias("__disk"),
    )
    location = F.when(F.col("__disk"), F.lit("on_disk")).otherwise(F.lit("on_tape"))
    return per_path.select("path", location.alias("location"), "tape_size")


def level1_documents(unknown_on_tape: DataFrame, spot_map: DataFrame) -> DataFrame:
    """(id, info) built from path and size alone for on-tape paths the catalogue lacks."""
    with_spot = assign_spot(unknown_on_tape, spot_map, "path")
    name = base_name("path")
    directory = F.regexp_extract("path", r"^(?s)(.*)/", 1)
    info = info_struct(
        name=name, name_auto=name, directory=directory, size=F.col("tape_size"), md5=F.lit(""),
        location=F.lit("on_tape"), type=F.lit("file"), format=file_format("path"), spot_name=F.col("spot"),
    )
    return with_spot.select(path_id("path").alias("id"), info.alias("info"))


def build_level1_documents(tape: DataFrame, files: DataFrame, spot_map: DataFrame) -> DataFrame:
    """(id, info) for on-tape-only paths unknown to the catalogue, built from path and size."""
    tape_only = tape_summary(tape).where(F.col("location") == "on_tape").withColumn("id", path_id("path"))
    unknown = tape_only.join(files.select("id"), "id", "left_anti")
    return level1_documents(unknown, spot_map)


def tape_status(files: DataFrame, tape: DataFrame) -> DataFrame:
    """(path, id, status, old_location, new_location, tape_size) per located tape path, one join."""
    return location_status(files, tape_summary(tape), keep=("tape_size",))


def sync_tape_inventory(files: DataFrame, status: DataFrame, spot_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new catalogue, rescan paths) of a whole tape sync from a precomputed ``tape_status``.

    Existing documents get the inventory's location; unknown on-tape files get
    level-1 documents; unknown on-disk files are listed for a rescan instead.
    """
    updated = sync_location(files, status)
    unknown = status.where(F.col("status") == "unknown")
    level1 = level1_documents(unknown.where(F.col("new_location") == "on_tape").select("path", "tape_size"), spot_map)
    rescan = unknown.where(F.col("new_location") == "on_disk").select("path")
    return updated.unionByName(level1), rescan


def manifest_by_path(manifest: DataFrame, spot_map: DataFrame) -> DataFrame:
    """One manifest entry per path; when spots share a path, the one with the longest root wins."""
    roots = bounded_broadcast(spot_map.select("spot", F.length("root").alias("__len")))
    return manifest.join(roots, "spot").groupBy("path").agg(
        F.max_by(F.struct("spot", "md5"), "__len").alias("w")
    ).select("path", "w.spot", "w.md5")


def lookup_checksums(files_with_path: DataFrame, entries: DataFrame) -> DataFrame:
    """(id, path, manifest_md5) per document with a path; '' when the manifest has none."""
    joined = files_with_path.select("id", "path").join(entries.select("path", F.col("md5").alias("m")), "path", "left")
    return joined.select("id", "path", F.coalesce(F.col("m"), F.lit("")).alias("manifest_md5"))


def checksum_mismatches(files_with_path: DataFrame, entries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, path, old_md5, new_md5, *keep) where the stored md5 is not the manifest's string.

    ``keep`` names further manifest-entry columns (such as ``spot``) to carry along.
    """
    joined = files_with_path.select("id", "path", F.col("info.md5").alias("old_md5")).join(
        entries.select("path", F.col("md5").alias("new_md5"), *keep), "path"
    )
    return joined.where(~F.col("old_md5").eqNullSafe(F.col("new_md5"))).select(
        "id", "path", "old_md5", "new_md5", *keep
    )


def sync_checksums(files: DataFrame, mismatches: DataFrame) -> DataFrame:
    """The catalogue with every mismatching md5 overwritten; nothing inserted."""
    return ch.set_field(files, mismatches.select("id", F.col("new_md5").alias("value")), "md5")


def checksum_worklist(files: DataFrame) -> DataFrame:
    """(id, path) of documents whose md5 is '' and whose location is not on_tape (NULL passes)."""
    return files.where(
        (F.col("info.md5") == "") & ~F.col("info.location").eqNullSafe(F.lit("on_tape"))
    ).select("id", doc_path().alias("path"))


def pending_spots(spot_map: DataFrame, done: DataFrame) -> DataFrame:
    """Map spots not yet in ``done`` (exact names)."""
    return spot_map.select("spot", "root").join(done.select("spot"), "spot", "left_anti")


def store_checksums(files: DataFrame, hashes: DataFrame) -> DataFrame:
    """The catalogue with md5 set from computed hashes; rows whose hashing failed keep theirs."""
    ok = hashes.where(F.col("error").isNull() & (F.col("md5") != ""))
    return ch.set_field(files, ok.select("id", F.col("md5").alias("value")), "md5")
