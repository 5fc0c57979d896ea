"""Search over the scene and file catalogues: filters, top-k, facets, terms, completions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tessera.functions.geometry import ring_intersects_box
from tessera.functions.paths import doc_path
from tessera.session import bounded_broadcast

DISPLAY_TYPE = "spatial.geometries.display.type"

# Default search envelope: west, north, east, south.
DEFAULT_ENVELOPE = (-4.75, 53.12, 25.13, 41.11)


def bool_filter(
    df: DataFrame,
    must: Sequence[Column] = (),
    should: Sequence[Column] = (),
    must_not: Sequence[Column] = (),
    minimum_should_match: int | None = None,
) -> DataFrame:
    """Rows meeting a boolean filter: every ``must``, enough ``should``, no ``must_not``.

    A condition that is NULL counts as not met, so a ``must_not`` on a missing
    field keeps the row.  ``minimum_should_match`` defaults to 1 when only
    ``should`` conditions are given and to 0 when ``must`` conditions are too.
    """
    met = [F.coalesce(c, F.lit(False)) for c in must]
    wanted = minimum_should_match if minimum_should_match is not None else (1 if should and not must else 0)
    if should and wanted > 0:
        hits = sum((F.coalesce(c, F.lit(False)).cast("int") for c in should), F.lit(0))
        met.append(hits >= F.lit(wanted))
    met += [~F.coalesce(c, F.lit(False)) for c in must_not]
    cond = F.lit(True)
    for c in met:
        cond = cond & c
    return df.where(cond)


def has_display(scenes: DataFrame) -> DataFrame:
    return scenes.where(F.col(DISPLAY_TYPE).isNotNull())


def select_scenes(
    scenes: DataFrame, should: Sequence[Column] = (), must_not: Sequence[Column] = ()
) -> DataFrame:
    """Scenes with a display geometry (and any further conditions), cut to the search result's field set."""
    return bool_filter(scenes, [F.col(DISPLAY_TYPE).isNotNull()], should, must_not).select(
        "id",
        F.col("data_format.format").alias("format"),
        F.col("file.filename").alias("filename"),
        F.col("file.path").alias("path"),
        F.col("file.data_file").alias("data_file"),
        F.col("file.quicklook_file").alias("quicklook_file"),
        F.col("file.location").alias("location"),
        F.col("file.directory").alias("directory"),
        F.col("misc.platform.Satellite").alias("satellite"),
        F.col("misc.platform.Mission").alias("mission"),
        F.col("temporal.start_time").alias("start_time"),
        F.col("spatial.geometries.display").alias("display"),
    )


def missing_field(scenes: DataFrame, field: str = "misc.platform.Mission") -> DataFrame:
    """Scenes whose ``field`` is NULL, a NULL parent included; '' counts as present.

    An array field also counts as missing when it is empty or holds only NULLs,
    as an indexed document with no values has nothing to find.
    """
    value = F.col(field)
    absent = value.isNull()
    if isinstance(scenes.select(value).schema[0].dataType, ArrayType):
        absent = absent | (F.size(F.filter(value, lambda v: v.isNotNull())) == 0)
    return scenes.where(absent).select("id", F.col("file.path").alias("path"))


def newest(scenes: DataFrame, k: int = 200) -> DataFrame:
    """The k newest scenes by start time (NULL last, ties by id) with rank 1..k.

    Planned as a top-k (TakeOrderedAndProject): each partition keeps k rows and
    only those reach the final ordering.
    """
    top = scenes.orderBy(F.desc_nulls_last("temporal.start_time"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc_nulls_last("start_time"), F.asc("id"))
    return top.select(
        "id", F.col("temporal.start_time").alias("start_time"), F.col("file.path").alias("path")
    ).withColumn("rank", F.row_number().over(w)).select("rank", "id", "start_time", "path")


def latest_scenes(scenes: DataFrame, k: int = 200) -> DataFrame:
    return newest(has_display(scenes), k)


def facet(scenes: DataFrame, field: str = "misc.platform.Satellite", k: int = 10, name: str = "satellite") -> DataFrame:
    """Top-k non-NULL values of ``field`` by count desc, value asc, with rank from 1."""
    counts = scenes.where(F.col(field).isNotNull()).groupBy(F.col(field).alias(name)).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    top = counts.orderBy(F.desc("n"), F.asc(name)).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc(name))
    return top.withColumn("rank", F.row_number().over(w)).select(name, "n", "rank")


def envelope_hit(west: float, north: float, east: float, south: float) -> Column:
    """Whether a scene has a display geometry and its search footprint meets the closed rectangle."""
    ring = F.get(F.col("spatial.geometries.search.coordinates"), 0)
    meets = F.coalesce(ring_intersects_box(ring, west, south, east, north), F.lit(False))
    return F.col(DISPLAY_TYPE).isNotNull() & meets


def envelope_filter(scenes: DataFrame, west: float, north: float, east: float, south: float) -> DataFrame:
    """Scenes with a display geometry whose search footprint meets the closed rectangle."""
    return scenes.where(envelope_hit(west, north, east, south))


def scenes_in_envelope(scenes: DataFrame, envelope: Sequence[float] = DEFAULT_ENVELOPE) -> DataFrame:
    west, north, east, south = envelope
    return envelope_filter(scenes, west, north, east, south).select("id", F.col("file.path").alias("path"))


def scene_search_page(scenes: DataFrame, envelope: Sequence[float] = DEFAULT_ENVELOPE) -> DataFrame:
    """One search request: newest 200 hits, a 10-bucket facet over hits, a 30-bucket one over all."""
    west, north, east, south = envelope
    hit = envelope_hit(west, north, east, south)
    page = newest(scenes.where(hit), 200).select(
        F.lit("hit").alias("kind"), "rank", "id", F.lit(None).cast("string").alias("satellite"),
        F.lit(None).cast("bigint").alias("n"),
    )
    # Both facets come from one aggregation: all scenes, and those the search hits.
    sat = F.col("misc.platform.Satellite")
    counts = scenes.where(sat.isNotNull()).groupBy(sat.alias("satellite")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_all"), F.count_if(hit).cast("bigint").alias("n_hit")
    )

    def top(n_col: str, k: int, kind: str) -> DataFrame:
        ranked = counts.where(F.col(n_col) > 0).select("satellite", F.col(n_col).alias("n"))
        ranked = ranked.orderBy(F.desc("n"), F.asc("satellite")).limit(k)
        w = Window.orderBy(F.desc("n"), F.asc("satellite"))
        return ranked.select(
            F.lit(kind).alias("kind"), F.row_number().over(w).alias("rank"), F.lit(None).cast("string").alias("id"),
            "satellite", "n",
        )

    return page.unionByName(top("n_hit", 10, "facet")).unionByName(top("n_all", 30, "all"))


def name_terms(files: DataFrame) -> DataFrame:
    """Distinct (id, term): maximal runs of Unicode letters in the lower-cased file name."""
    terms = F.regexp_extract_all(F.lower(F.col("info.name")), F.lit(r"\p{L}+"), 0)
    return files.select("id", F.explode(F.array_distinct(terms)).alias("term"))


def path_terms(files: DataFrame) -> DataFrame:
    """Distinct (id, term): path words split at non-alphanumerics and lower-to-upper case changes."""
    pieces = F.split(doc_path(), r"[^\p{L}\p{Nd}]+")
    camel = F.transform(pieces, lambda s: F.regexp_replace(s, r"(\p{Ll})(?=\p{Lu})", "$1 "))
    words = F.flatten(F.transform(camel, lambda s: F.split(s, " ")))
    return files.select("id", F.explode(F.array_distinct(words)).alias("term")).where(F.col("term") != "")


def searchable(c: Column) -> Column:
    return F.when(F.length(c).between(5, 256), c)


def parameter_terms(scenes: DataFrame) -> DataFrame:
    """One row per parameter pair (pos from 1), with the whole strings kept when 5 to 256 characters."""
    exploded = scenes.select("id", F.posexplode("parameters").alias("pos0", "p"))
    return exploded.select(
        "id", (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("p.name").alias("name"), F.col("p.value").alias("value"),
        searchable(F.col("p.name")).alias("name_term"), searchable(F.col("p.value")).alias("value_term"),
    )


def suggest_by_prefix(files: DataFrame, prefixes: DataFrame, k: int = 5, salt_buckets: int = 32) -> DataFrame:
    """Top-k completions of ``info.name_auto`` per typed prefix, by frequency then value.

    Each distinct suggestion is keyed by its own lower-cased prefixes of the few
    distinct lengths that were typed (a short list, bounded by the longest typed
    prefix), then equi-joined to the typed prefixes.  The top-k runs in two rounds:
    first inside (prefix, hash bucket) groups, then over the k survivors of each
    bucket, so a prefix matching everything (the empty prefix) is never ranked in
    one group; each round also keeps only k rows per group before its shuffle.
    The typed prefixes are broadcast only when a bounded count proves them few.
    """
    freq = files.where(F.col("info.name_auto").isNotNull()).groupBy(
        F.col("info.name_auto").alias("suggestion")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("freq"))
    typed = prefixes.where(F.col("prefix").isNotNull()).select(
        F.col("prefix"), F.lower("prefix").alias("__lp")
    ).distinct().withColumn("__n", F.length("__lp"))
    lengths = sorted(r[0] for r in typed.select("__n").distinct().collect())
    if not lengths:
        return typed.select(
            "prefix", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("suggestion"),
            F.lit(None).cast("bigint").alias("freq"),
        ).limit(0)
    lowered = F.lower("suggestion")
    keyed = freq.select(
        "suggestion", "freq",
        F.explode(F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(lowered))).alias("__n"),
    ).withColumn("__lp", F.expr("substring(lower(suggestion), 1, __n)"))
    matched = keyed.join(bounded_broadcast(typed), ["__lp", "__n"])
    bucket = F.pmod(F.xxhash64("suggestion"), F.lit(salt_buckets))
    order = [F.desc("freq"), F.asc("suggestion")]
    w1 = Window.partitionBy("prefix", "__b").orderBy(*order)
    round1 = matched.withColumn("__b", bucket).withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k)
    w2 = Window.partitionBy("prefix").orderBy(*order)
    return round1.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k).select(
        "prefix", F.col("rank").cast("int").alias("rank"), "suggestion", "freq"
    )
