"""Existence checks and coverage counts: which archive files the catalogues hold.

A batch of point lookups becomes one equi-join against the catalogue's key,
after the catalogue side is reduced to (key, n_hits) by a partial aggregation.
Keys are SHA-1 ids, which hash evenly, so a spot holding a large share of the
files does not skew the join; grouping by spot happens after the join, as a
map-side-combined aggregation of a few counters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.paths import path_id, pct
from tessera.session import bounded_broadcast


def hit_status(n_hits) -> Column:
    n = F.col(n_hits) if isinstance(n_hits, str) else n_hits
    return F.when(n == 0, F.lit("missing")).when(n == 1, F.lit("present")).otherwise(F.lit("ambiguous"))


def key_counts(catalog: DataFrame, keys: Sequence[Column], names: Sequence[str]) -> DataFrame:
    """Catalogue rows per key value, as (names..., n_hits)."""
    projected = catalog.select(*[k.alias(n) for k, n in zip(keys, names)])
    return projected.groupBy(*names).agg(F.count(F.lit(1)).alias("n_hits"))


def exists_by_keys(
    items: DataFrame,
    item_keys: Sequence[Column],
    catalog: DataFrame,
    catalog_keys: Sequence[Column],
    names: Sequence[str],
) -> DataFrame:
    """Mark each item present, missing or ambiguous by keys derived from it.

    ``item_keys`` and ``catalog_keys`` are Column expressions computing the same
    lookup key (one column per name) on each side.  Returns the item columns plus
    the key columns, ``n_hits`` and ``status``.  Empty input gives no rows.
    """
    keyed = items.select("*", *[k.alias(n) for k, n in zip(item_keys, names)])
    counts = key_counts(catalog, catalog_keys, names)
    joined = keyed.join(counts, list(names), "left")
    n = F.coalesce(F.col("n_hits"), F.lit(0)).cast("bigint")
    return joined.withColumn("n_hits", n).withColumn("status", hit_status("n_hits"))


def exists_by_id(paths: DataFrame, files: DataFrame) -> DataFrame:
    """(path, id, n_hits, status) for each distinct listed path, by SHA-1 path id."""
    distinct = paths.select("path").distinct()
    marked = exists_by_keys(distinct, [path_id("path")], files, [F.col("id")], ["id"])
    return marked.select("path", "id", "n_hits", "status")


def exists_by_path(paths: DataFrame, scenes: DataFrame) -> DataFrame:
    """(path, n_hits, status) for each distinct listed path, by exact scene file path."""
    distinct = paths.select("path").distinct()
    marked = exists_by_keys(distinct, [F.col("path")], scenes, [F.col("file.path")], ["__k"])
    return marked.select("path", "n_hits", "status")


def exists_by_dir_name(
    paths: DataFrame, catalog: DataFrame, dir_key: str = "info.directory", name_key: str = "info.name"
) -> DataFrame:
    """Existence by (directory, name) split at the last '/'; paths without '/' are skipped.

    The catalogue side is keyed on ``dir_key`` and ``name_key``: a file's
    directory and name, or a scene's directory and data file.
    """
    distinct = paths.select("path").distinct().where(F.col("path").contains("/"))
    split = distinct.select(
        "path",
        F.regexp_extract("path", r"^(?s)(.*)/", 1).alias("directory"),
        F.substring_index("path", "/", -1).alias("name"),
    )
    marked = exists_by_keys(
        split, [F.col("directory"), F.col("name")], catalog,
        [F.col(dir_key), F.col(name_key)], ["__d", "__n"],
    )
    return marked.select("path", "directory", "name", "n_hits", "status")


def exists_by_custom_key(items: DataFrame, item_keys: dict, catalog: DataFrame, catalog_keys: dict) -> DataFrame:
    """Existence check on keys the caller derives: ``{name: Column}`` on each side."""
    names = list(item_keys)
    return exists_by_keys(items, [item_keys[n] for n in names], catalog, [catalog_keys[n] for n in names], names)


def missing_listed(paths: DataFrame, files: DataFrame) -> DataFrame:
    """Listed rows (duplicates kept) whose path id matches no catalogue id."""
    ids = files.select("id")
    return paths.join(ids, path_id(paths["path"]) == ids["id"], "left_anti")


def missing_files(paths: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct (spot, path) listed but absent from the catalogue."""
    return missing_listed(paths.select("spot", "path").distinct(), files)


def spot_coverage(paths: DataFrame, spot_map: DataFrame, files: DataFrame) -> DataFrame:
    """Per map spot: distinct listed paths, indexed (ambiguous counts), missing, pct_missing."""
    return coverage_from_marked(mark_listed(paths, files), spot_map)


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """Spot rows plus one grand-total row (spot NULL) whose percentage uses the summed counts."""
    rolled = coverage.rollup("spot").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.sum("indexed").cast("bigint").alias("indexed"),
        F.sum("missing").cast("bigint").alias("missing"),
        F.grouping("spot").alias("g"),
    )
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    indexed = F.coalesce(F.col("indexed"), F.lit(0)).cast("bigint")
    missing = F.coalesce(F.col("missing"), F.lit(0)).cast("bigint")
    return rolled.select(
        "spot", (F.col("g") == 1).alias("is_total"), total.alias("total"), indexed.alias("indexed"),
        missing.alias("missing"), pct(missing, total, 0.0).alias("pct_missing"),
    )


def mark_listed(paths: DataFrame, files: DataFrame) -> DataFrame:
    """Every listed line (duplicates kept) with ``n_hits``: catalogue rows whose id is SHA-1(path).

    One shuffle join of the listing against the catalogue's (id, n_hits); the
    audit outputs are all derived from this table.
    """
    counts = key_counts(files, [F.col("id")], ["id"])
    keyed = paths.withColumn("id", path_id("path"))
    return keyed.join(counts, "id", "left").select(
        "id", "spot", "line_no", "path", F.coalesce(F.col("n_hits"), F.lit(0)).cast("bigint").alias("n_hits")
    )


def spot_counts(marked: DataFrame) -> DataFrame:
    """Per listed spot: distinct listed paths (total) and how many of them are catalogued (indexed)."""
    # By id, as the join has dealt the rows, so that the listing is not shuffled again.
    distinct = marked.groupBy("id", "spot").agg(F.max("n_hits").alias("n_hits"))
    return distinct.groupBy("spot").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"), F.count_if(F.col("n_hits") > 0).cast("bigint").alias("indexed")
    )


def spot_findings(paths: DataFrame, files: DataFrame) -> DataFrame:
    """(spot, path, n_lines, n): per listed spot one row for every missing path, and one with path NULL for all others.

    ``n_lines`` tells how often a missing path is listed, ``n`` how many distinct paths a row stands for.  Most
    files are catalogued, so this is far smaller than the listing.
    """
    listed = paths.groupBy(path_id("path").alias("id"), "spot").agg(F.first("path").alias("path"), F.count(F.lit(1)).alias("n_lines"))
    known = files.select("id").distinct().withColumn("known", F.lit(True))
    lost = F.col("known").isNull()
    return listed.join(known, "id", "left").groupBy(
        "spot", F.when(lost, F.col("path")).alias("path"), F.when(lost, F.col("n_lines")).alias("n_lines")
    ).agg(F.count(F.lit(1)).alias("n"))


def counts_of_findings(findings: DataFrame) -> DataFrame:
    """Per listed spot: distinct listed paths (total) and how many of them are catalogued (indexed)."""
    return findings.groupBy("spot").agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("path").isNull(), F.col("n")).otherwise(0)).alias("indexed"))


def summary_lines(counts: DataFrame) -> DataFrame:
    """(spot, 'summary', text): the report's summary line per spot from its counts."""
    missing = F.col("total") - F.col("indexed")
    return counts.select(
        "spot", F.lit("summary").alias("kind"),
        F.format_string(
            "Summary: Total Files in Spot: %d Total Indexed: %d Total Missing: %d Percentage Missing: %s%% ",
            F.col("total"), F.col("indexed"), missing,
            F.format_number(pct(missing, F.col("total"), 0.0), 2).alias("p"),
        ).alias("text"),
    )


def missing_lines(marked: DataFrame) -> DataFrame:
    """(spot, 'missing', path) per distinct uncatalogued listed path; only missing rows are deduplicated."""
    lost = marked.where(F.col("n_hits") == 0).select("spot", "path").distinct()
    return lost.select("spot", F.lit("missing").alias("kind"), F.col("path").alias("text"))


def report_rows_from_marked(marked: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per listed spot: a summary line then its distinct missing paths, as (spot, kind, text)."""
    return summary_lines(counts if counts is not None else spot_counts(marked)).unionByName(missing_lines(marked))


def coverage_from_counts(counts: DataFrame, spot_map: DataFrame) -> DataFrame:
    """Per map spot: total, indexed, missing, pct_missing from per-spot counts (0 for unlisted spots)."""
    joined = spot_map.select("spot").join(counts, "spot", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    indexed = F.coalesce(F.col("indexed"), F.lit(0)).cast("bigint")
    return joined.select(
        "spot", total.alias("total"), indexed.alias("indexed"), (total - indexed).alias("missing"),
        pct(total - indexed, total, 0.0).alias("pct_missing"),
    )


def coverage_from_marked(marked: DataFrame, spot_map: DataFrame) -> DataFrame:
    """Per map spot: distinct listed paths, indexed, missing, pct_missing."""
    return coverage_from_counts(spot_counts(marked), spot_map)


def audit_report_rows(paths: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed spot: a summary line then its distinct missing paths, as (spot, kind, text)."""
    return report_rows_from_marked(mark_listed(paths, files))


def dir_file_counts(directories: DataFrame, files: DataFrame, dir_col: str = "path") -> DataFrame:
    """Files directly in each requested directory, 0 when none."""
    wanted = directories.select(F.col(dir_col).alias("directory")).where(F.col("directory").isNotNull()).distinct()
    counts = files.groupBy(F.col("info.directory").alias("directory")).agg(F.count(F.lit(1)).alias("n_files"))
    return wanted.join(counts, "directory", "left").select(
        "directory", F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint").alias("n_files")
    )


def directory_usage(files: DataFrame) -> DataFrame:
    """Files directly in and anywhere below each directory, and their volume, at all levels.

    Files are summed per directory before the sums go to the levels above, so that rows
    grow with directories.  Files without a directory count nowhere; unknown sizes are 0.
    """
    own = files.where(F.col("info.directory").isNotNull()).groupBy(F.split("info.directory", "/").alias("parts")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("info.size", F.lit(0))).alias("size"))
    levels = own.select("*", F.explode(F.sequence(F.lit(1), F.size("parts"))).alias("level"))
    levels = levels.withColumn("directory", F.array_join(F.slice("parts", 1, F.col("level")), "/"))
    return levels.where(~F.col("directory").isin("", "/")).groupBy("directory").agg(
        F.sum(F.when(F.col("level") == F.size("parts"), F.col("n")).otherwise(0)).alias("n_direct"),
        F.sum("n").alias("n_files"), F.sum("size").alias("bytes"))


def manifest_coverage(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Per spot: manifest entries in, out and ambiguous in the file catalogue, pct in."""
    marked = exists_by_keys(manifest.select("spot", "path"), [path_id("path")], files, [F.col("id")], ["id"])
    per = marked.groupBy("spot").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("n_hits") == 1).alias("n_in"),
        F.count_if(F.col("n_hits") == 0).alias("n_out"),
        F.count_if(F.col("n_hits") > 1).alias("n_ambiguous"),
    )
    return per.select(
        "spot", *[F.col(c).cast("bigint").alias(c) for c in ["n_entries", "n_in", "n_out", "n_ambiguous"]],
        pct("n_in", "n_entries", 100.0).alias("pct_in"),
    )


def deposit_backlog(events: DataFrame, files: DataFrame, stream_prefix: str = "deposit_ingest1.") -> DataFrame:
    """Per log of one stream: distinct deposited paths not in the catalogue, newest log first."""
    deposits = events.where(
        F.col("log_name").startswith(stream_prefix) & (F.col("action") == "DEPOSIT")
    ).select("log_name", "path").distinct()
    lost = missing_listed(deposits, files)
    return lost.groupBy("log_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_missing")).orderBy(
        F.desc("log_name")
    )


def catalogue_quality(files_with_spot: DataFrame) -> DataFrame:
    """Per owning spot (NULL its own row): files and counts of missing or wrong fields."""
    return files_with_spot.groupBy("spot").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.count_if(F.col("info.md5") == "").cast("bigint").alias("n_md5_empty"),
        F.count_if(F.col("info.md5").isNull()).cast("bigint").alias("n_md5_null"),
        F.count_if(F.col("info.location").isNull()).cast("bigint").alias("n_location_null"),
        F.count_if(F.col("info.spot_name").isNull()).cast("bigint").alias("n_spot_name_null"),
        F.count_if(
            F.col("info.spot_name").isNotNull() & ~F.col("info.spot_name").eqNullSafe(F.col("spot"))
        ).cast("bigint").alias("n_spot_name_wrong"),
    )


def files_under_rules(files_with_path: DataFrame, rules: DataFrame) -> DataFrame:
    """(namespace, group_name, metadata_pattern, file columns...) for each file under a group root.

    The ancestor explode of distinct parent directories meets the (small) rule
    table in an equi-join; a file is kept once per group even for repeated roots.
    """
    from tessera.functions.paths import ancestors

    parent = F.regexp_extract(F.col("path"), r"^(?s)(.*)/", 1)
    parents = files_with_path.select(F.when(F.col("path").contains("/"), parent).alias("__parent")).distinct()
    exploded = parents.select("__parent", F.inline(ancestors("__parent", True))).select(
        "__parent", F.col("ancestor").alias("__root")
    )
    groups = rules.select("namespace", "group_name", "metadata_pattern", F.col("root").alias("__root")).distinct()
    small = bounded_broadcast(groups)
    parent_hits = exploded.join(small, "__root").select("__parent", "namespace", "group_name", "metadata_pattern")
    rows = files_with_path.withColumn("__parent", F.when(F.col("path").contains("/"), parent))
    by_parent = rows.join(parent_hits, "__parent").drop("__parent")
    exact = rows.drop("__parent").join(small.withColumnRenamed("__root", "path"), "path")
    cols = by_parent.columns
    return by_parent.unionByName(exact.select(*cols)).dropDuplicates(["namespace", "group_name", "path"] + (
        ["id"] if "id" in cols else []
    ))


def name_matches(name, pattern) -> Column:
    """Regular-expression match of ``pattern`` anchored at the start of ``name`` only."""
    return F.regexp_like(name, F.concat(F.lit("^(?:"), pattern, F.lit(")")))


def collection_coverage(paths: DataFrame, rules: DataFrame, scenes: DataFrame) -> DataFrame:
    """Per rule group with roots: matching listed files, in / out / ambiguous in scenes, pct in."""
    distinct = paths.select("path").distinct()
    under = files_under_rules(distinct, rules)
    matching = under.where(name_matches(F.substring_index("path", "/", -1), F.col("metadata_pattern")))
    marked = exists_by_keys(
        matching.select("namespace", "group_name", "path"), [F.col("path")], scenes, [F.col("file.path")], ["__k"]
    )
    per = marked.groupBy("namespace", "group_name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("n_hits") == 1).alias("n_in"),
        F.count_if(F.col("n_hits") == 0).alias("n_out"),
        F.count_if(F.col("n_hits") > 1).alias("n_ambiguous"),
    )
    groups = rules.where(F.col("root").isNotNull()).select("namespace", "group_name").distinct()
    joined = groups.join(per, ["namespace", "group_name"], "left")
    cnt = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ["n_files", "n_in", "n_out", "n_ambiguous"]}
    return joined.select(
        "namespace", "group_name", *[cnt[c].alias(c) for c in cnt],
        pct(cnt["n_in"], cnt["n_files"], 100.0).alias("pct_in"),
    )


def filter_by_roots(files_with_path: DataFrame, rules: DataFrame, namespace: str) -> DataFrame:
    """Files under any root of a namespace, once each; unknown namespaces raise."""
    ns_rules = rules.where(F.col("namespace") == namespace)
    if ns_rules.limit(1).count() == 0:
        raise ValueError(f"unknown collection namespace: {namespace!r}")
    under = files_under_rules(files_with_path, ns_rules.where(F.col("root").isNotNull()))
    return under.select("id", "path").distinct()


def filter_by_name_pattern(files_with_path: DataFrame, rules: DataFrame) -> DataFrame:
    """(namespace, group_name, id, name) for files under a group root whose name matches its pattern."""
    under = files_under_rules(files_with_path, rules.where(F.col("root").isNotNull()))
    return under.where(name_matches(F.col("name"), F.col("metadata_pattern"))).select(
        "namespace", "group_name", "id", "name"
    ).distinct()
