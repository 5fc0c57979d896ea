"""Jobs that compare the archive's sources with each other and build catalogues from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.functions.paths import base_name, path_id
from tessera.operators import archive, hierarchy
from tessera.operators.records import nearest_records
from tessera.plans import inputs
from tessera.session import table, work_path
from tessera.sources import text


def reconcile_archive(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Which of listing, manifests, tape inventory and catalogue hold each path, and whether sizes agree.

    Beside the table, two text lists are written: ``uncatalogued``, listed paths without a document,
    and ``unlisted``, catalogued paths that no listing has.
    """
    target = out_dir or work_path(spark, "reconcile-archive")
    rows = archive.reconcile(inputs.listed_paths(spark, base), inputs.manifests(spark, base).rows,
                             inputs.tape_files(spark, base), inputs.file_docs(spark, base))
    sinks.write_table(rows, f"{target}/paths")
    rows = sinks.read_table(spark, f"{target}/paths")
    sinks.write_lines(rows.where("listed and not catalogued"), "path", f"{target}/uncatalogued")
    sinks.write_lines(rows.where("catalogued and not listed"), "path", f"{target}/unlisted")
    return rows


def build_file_catalogue(spark: SparkSession, spots: str, manifests: str, listings: str, tape: DataFrame,
                         out_dir: str | None = None) -> DataFrame:
    """A new file catalogue of the whole archive, built from its text files and written as a table.

    ``spots`` is a file of ``spot=root`` lines, ``manifests`` a folder with one folder of manifests per
    spot, of which only the newest is opened, and ``listings`` a folder of ``<spot>.txt`` files.  Lines
    of map and manifests that do not parse are written to ``rejects``.
    """
    target = out_dir or work_path(spark, "file-catalogue")
    spot_map = text.read_spot_map(text.read_text_lines(spark, spots), separator="=")
    entries = text.parse_manifests(text.read_manifest_files(spark, manifests), spot_map.rows)
    rejects = entries.rejects.unionByName(spot_map.rejects, allowMissingColumns=True)
    sinks.write_table(rejects, f"{target}/rejects")
    docs = archive.file_catalogue(text.read_path_list_files(spark, listings), entries.rows, tape, spot_map.rows)
    sinks.write_table(docs, f"{target}/catalogue")
    return sinks.read_table(spark, f"{target}/catalogue")


def build_directory_catalogue(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """A new directory catalogue of the whole archive, links included, written as a table.

    Each directory has its archive path, reached through links, and the record of that path; so a link
    carries the record of the original.  Links that lead nowhere in the archive are left out.
    """
    links, spot_map = hierarchy.close_links(inputs.link_map(spark, base)), inputs.spot_map(spark, base)
    flagged = hierarchy.flag_canonical_paths(links.select(F.col("link_path").alias("path")), links, spot_map)
    dirs = hierarchy.directories_of(inputs.listed_paths(spark, base), flagged.where(F.col("archive_path").isNotNull()))
    located = hierarchy.flag_canonical_paths(dirs, links, spot_map)
    located = located.select("path", F.coalesce("archive_path", "path").alias("archive_path"))
    found = nearest_records(located, inputs.record_map(spark, base), "archive_path").withColumnRenamed("path", "archive_path")
    rows = located.join(found, "archive_path", "left").select(
        path_id("path").alias("id"), "path", "archive_path", base_name("path").alias("dir"),
        (F.size(F.split("path", "/")) - 1).alias("depth"), (F.col("archive_path") != F.col("path")).alias("link"),
        F.lit("dir").alias("type"), "title", "url", "record_type")
    target = f"{out_dir or work_path(spark, 'directory-catalogue')}/catalogue"
    sinks.write_table(rows, target)
    return sinks.read_table(spark, target)


def plan_catalogue_changes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The changes that bring the file catalogue in line with listings, manifests and tape, written as a table."""
    tape = inputs.tape_files(spark, base)
    wanted = archive.file_catalogue(inputs.listed_paths(spark, base), inputs.manifests(spark, base).rows, tape, inputs.spot_map(spark, base))
    target = out_dir or work_path(spark, "catalogue-changes")
    sinks.write_table(archive.catalogue_changes(wanted, inputs.file_docs(spark, base), tape), f"{target}/changes")
    return sinks.read_table(spark, f"{target}/changes")


def fixity_audit(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Files added, removed, rewritten or changed without a write between each spot's two newest manifests.

    Lines of these manifests that do not parse are written to ``rejects``.
    """
    lines, spot_map = table(spark, base, "manifest_lines"), inputs.spot_map(spark, base)
    two = text.newest_logs(lines, 2)
    logs = two.groupBy("spot").agg(F.min("log_name").alias("old"), F.max("log_name").alias("new")).where("old < new")
    two = two.join(logs, "spot", "left_semi")
    parsed = text.parse_manifests(text.lines_of_logs(lines, two), spot_map)
    sinks.write_table(parsed.rejects, f"{out_dir or work_path(spark, 'fixity-audit')}/rejects")
    return archive.fixity_changes(parsed.rows, logs)
