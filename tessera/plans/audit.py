"""Audit jobs over a folder of tables: listings against the catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.paths import path_id
from tessera.operators import audit, hierarchy
from tessera.plans import inputs


def spot_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per map spot: listed files, catalogued, missing and percent missing."""
    return audit.spot_coverage(inputs.listed_paths(spark, base), inputs.spot_map(spark, base), inputs.file_docs(spark, base))


def coverage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Spot coverage rows plus a grand total from the summed counts."""
    return audit.coverage_summary(spot_coverage(spark, base))


def with_path_id(spark: SparkSession, base: str) -> DataFrame:
    """Every listed line keyed by the SHA-1 id of its path."""
    return inputs.listed_paths(spark, base).select("spot", "line_no", "path", path_id("path").alias("id"))


def read_path_lists(spark: SparkSession, base: str) -> DataFrame:
    """Listing lines cleaned of line endings, empty lines skipped."""
    return inputs.listed_paths(spark, base)


def exists_by_id(spark: SparkSession, base: str) -> DataFrame:
    return audit.exists_by_id(inputs.listed_paths(spark, base), inputs.file_docs(spark, base))


def exists_by_path(spark: SparkSession, base: str) -> DataFrame:
    return audit.exists_by_path(inputs.listed_paths(spark, base), inputs.scene_docs(spark, base))


def exists_by_dir_name(spark: SparkSession, base: str) -> DataFrame:
    return audit.exists_by_dir_name(inputs.listed_paths(spark, base), inputs.file_docs(spark, base))


def exists_by_data_file(spark: SparkSession, base: str) -> DataFrame:
    """Listed paths marked present, missing or ambiguous by the scenes' directory and data file."""
    return audit.exists_by_dir_name(
        inputs.listed_paths(spark, base), inputs.scene_docs(spark, base), "file.directory", "file.data_file"
    )


def exists_by_custom_key(spark: SparkSession, base: str) -> DataFrame:
    """Existence of listed files by (lower-cased directory, name), a key the caller chose."""
    listed = inputs.listed_paths(spark, base).select("path").distinct().where(F.col("path").contains("/"))
    item_keys = {
        "dir_key": F.lower(F.regexp_extract("path", r"^(?s)(.*)/", 1)),
        "name_key": F.substring_index("path", "/", -1),
    }
    catalog_keys = {"dir_key": F.lower(F.col("info.directory")), "name_key": F.col("info.name")}
    out = audit.exists_by_custom_key(listed, item_keys, inputs.file_docs(spark, base), catalog_keys)
    return out.select("path", "dir_key", "name_key", "n_hits", "status")


def fetch_documents(spark: SparkSession, base: str) -> DataFrame:
    """The stored document of each distinct listed path, all NULL when absent."""
    from tessera.schema import FLAT_FILE_COLUMNS, flatten_info

    listed = inputs.listed_paths(spark, base).select("path").distinct().withColumn("id", path_id("path"))
    docs = inputs.file_docs(spark, base)
    joined = listed.join(docs, "id", "left")
    return flatten_info(joined, extra=["path"]).select("path", *FLAT_FILE_COLUMNS)


def missing_files(spark: SparkSession, base: str) -> DataFrame:
    return audit.missing_files(inputs.listed_paths(spark, base), inputs.file_docs(spark, base))


def merge_missing_lists(spark: SparkSession, base: str) -> DataFrame:
    """Every listed line without a catalogue document, duplicates kept."""
    return audit.missing_listed(inputs.listed_paths(spark, base), inputs.file_docs(spark, base)).select(
        "spot", "line_no", "path"
    )


def assign_spot(spark: SparkSession, base: str) -> DataFrame:
    """Owning spot of each catalogued file with a path."""
    files = inputs.files_with_path(spark, base).select("id", "path")
    return hierarchy.assign_spot(files, inputs.spot_map(spark, base)).select("id", "path", "spot")


def explode_ancestors(spark: SparkSession, base: str) -> DataFrame:
    dirs = inputs.dir_docs(spark, base).where(F.col("path").startswith("/"))
    return hierarchy.explode_ancestors(dirs, "path", include_self=True)


def dir_file_counts(spark: SparkSession, base: str) -> DataFrame:
    return audit.dir_file_counts(inputs.dir_docs(spark, base), inputs.file_docs(spark, base))


def directory_usage(spark: SparkSession, base: str) -> DataFrame:
    """Number and volume of catalogued files below every directory."""
    return audit.directory_usage(inputs.file_docs(spark, base))


def manifest_coverage(spark: SparkSession, base: str) -> DataFrame:
    return audit.manifest_coverage(inputs.manifests(spark, base).rows, inputs.file_docs(spark, base))


def deposit_backlog(spark: SparkSession, base: str) -> DataFrame:
    return audit.deposit_backlog(inputs.deposit_events(spark, base).rows, inputs.file_docs(spark, base))


def catalogue_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per owning spot: files lacking checksum, location or spot name, or naming the wrong spot."""
    from tessera.functions.paths import doc_path

    docs = inputs.file_docs(spark, base).withColumn("path", doc_path())
    with_spot = hierarchy.assign_spot(docs, inputs.spot_map(spark, base))
    return audit.catalogue_quality(with_spot)


def read_collection_rules(spark: SparkSession, base: str) -> DataFrame:
    from tessera.sources.rules import flatten_rules

    return flatten_rules(inputs.rule_config(spark, base))


def filter_by_roots(spark: SparkSession, base: str, namespace: str = "eo-scenes") -> DataFrame:
    from tessera.sources.rules import flatten_rules

    rules = flatten_rules(inputs.rule_config(spark, base), keep_empty=True)
    files = inputs.files_with_path(spark, base).select("id", "path")
    return audit.filter_by_roots(files, rules, namespace)


def filter_by_name_pattern(spark: SparkSession, base: str) -> DataFrame:
    from tessera.sources.rules import flatten_rules

    rules = flatten_rules(inputs.rule_config(spark, base))
    files = inputs.files_with_path(spark, base).select("id", "path", F.col("info.name").alias("name"))
    return audit.filter_by_name_pattern(files, rules)


def collection_coverage(spark: SparkSession, base: str) -> DataFrame:
    from tessera.sources.rules import flatten_rules

    rules = flatten_rules(inputs.rule_config(spark, base))
    return audit.collection_coverage(inputs.listed_paths(spark, base), rules, inputs.scene_docs(spark, base))


def read_spot_map(spark: SparkSession, base: str) -> DataFrame:
    return inputs.spot_map(spark, base)


def spot_map_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Spot map lines that are not 'spot root', with line_no and reason."""
    return inputs.spot_map_parsed(spark, base).rejects


def manifest_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the newest manifests that are not five-field entries."""
    return inputs.manifests(spark, base).rejects


def read_manifests(spark: SparkSession, base: str) -> DataFrame:
    return inputs.manifests(spark, base).rows


def read_deposit_logs(spark: SparkSession, base: str) -> DataFrame:
    return inputs.deposit_events(spark, base).rows


def with_path_parts(spark: SparkSession, base: str) -> DataFrame:
    from tessera.functions.paths import base_name, dir_name, extension

    listed = inputs.listed_paths(spark, base)
    return listed.select(
        "spot", "line_no", "path", dir_name("path").alias("directory"), base_name("path").alias("name"),
        extension(base_name("path")).alias("extension"),
    )


def classify_formats(spark: SparkSession, base: str) -> DataFrame:
    from tessera.functions.paths import file_format

    listed = inputs.listed_paths(spark, base).select("path").distinct()
    return listed.select("path", file_format("path").alias("format"))


def split_storage_paths(spark: SparkSession, base: str) -> DataFrame:
    return hierarchy.split_storage_paths(inputs.link_map(spark, base), "target")


def to_archive_path(spark: SparkSession, base: str) -> DataFrame:
    return hierarchy.to_archive_path(inputs.link_map(spark, base), inputs.spot_map(spark, base), "target")


def resolve_links(spark: SparkSession, base: str) -> DataFrame:
    return hierarchy.resolve_links(inputs.dir_docs(spark, base), inputs.link_map(spark, base), "path")


def flag_canonical_paths(spark: SparkSession, base: str) -> DataFrame:
    return hierarchy.flag_canonical_paths(
        inputs.dir_docs(spark, base), inputs.link_map(spark, base), inputs.spot_map(spark, base), "path"
    )

