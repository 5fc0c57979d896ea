"""Directory-tree joins: ancestors, deepest owning root, symbolic links, archive paths.

Path ancestry is the only non-equi condition in the catalogue.  Instead of a
``startswith`` join (which plans as a nested loop) every operator here explodes
the ancestors of the *distinct* keys and equi-joins them to the owner table, so
the join stays a hash join whatever the data size, and skewed hot paths are
deduplicated before they reach a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.paths import ancestors, parent_text, storage_spot, storage_suffix
from tessera.session import bounded_broadcast, provably_small

# Links followed before a path counts as unresolved (a cycle).
MAX_LINK_HOPS = 40


def explode_ancestors(paths: DataFrame, path_col: str = "path", include_self: bool = True) -> DataFrame:
    """One row (path, ancestor, level) per ancestor of each distinct path."""
    distinct = paths.select(F.col(path_col).alias("path")).where(F.col("path").isNotNull()).distinct()
    return distinct.select("path", F.inline(ancestors("path", include_self))).select(
        "path", "ancestor", "level"
    )


def deepest_owner(
    keys: DataFrame,
    key_col: str,
    owners: DataFrame,
    root_col: str,
    include_self: bool = True,
) -> DataFrame:
    """For each distinct key, the owner row whose root is the deepest ancestor(-or-self).

    Returns the distinct keys that have an owner, with the owner's columns.  A key
    is under a root when it equals it or starts with root + '/'.  Owners must have
    unique roots.  The owner table is broadcast only when a bounded count proves it
    small; otherwise this is a shuffle hash join on the ancestor text.
    """
    owner_cols = [c for c in owners.columns if c != root_col]
    exploded = explode_ancestors(keys, key_col, include_self).select(
        F.col("path").alias("__key"), F.col("ancestor").alias("__root")
    )
    own = owners.select(F.col(root_col).alias("__root"), *owner_cols).where(F.col("__root").isNotNull())
    matched = exploded.join(bounded_broadcast(own), "__root")
    best = matched.groupBy("__key").agg(
        F.max_by(F.struct("__root", *owner_cols), F.length("__root")).alias("__w")
    )
    return best.select(
        F.col("__key").alias(key_col),
        F.col("__w.__root").alias(root_col),
        *[F.col(f"__w.{c}").alias(c) for c in owner_cols],
    )


def with_deepest_owner(
    df: DataFrame, key_col: str, owners: DataFrame, root_col: str, include_self: bool = True
) -> DataFrame:
    """``df`` with the columns of its deepest owner (NULL when none), one row per input row."""
    best = deepest_owner(df.select(key_col), key_col, owners, root_col, include_self)
    return df.join(best, key_col, "left")


def _spot_by_depth(rows: DataFrame, spot_map: DataFrame, path_col: str) -> DataFrame:
    depth = F.size(F.split("root", "/"))
    depths = sorted((r[0] for r in spot_map.where("root is not null").select(depth).distinct().collect()), reverse=True)
    columns = rows.columns
    for d in depths:
        own = spot_map.where(depth == d).select(F.col("root").alias(f"__root{d}"), F.col("spot").alias(f"__spot{d}"))
        rows = rows.join(F.broadcast(own), F.substring_index(path_col, "/", d) == F.col(f"__root{d}"), "left")
    spot = F.coalesce(F.lit(None).cast("string"), *[F.col(f"__spot{d}") for d in depths])
    return rows.select(*[c for c in columns if c != "spot"], spot.alias("spot"))


def assign_spot(files_with_path: DataFrame, spot_map: DataFrame, path_col: str = "path") -> DataFrame:
    """Each row gets ``spot``: the spot whose root is the deepest at or above its path.

    A spot map that is provably small is broadcast once for each depth that roots have,
    and the path's beginning of that depth is looked up, so the rows stay where they are.
    For a larger one, the lookup runs on distinct parent directories, plus an exact match
    of the whole path, and the result is joined back on the parent.  The root '/' owns
    nothing; of spots that share a root, the first by name counts.
    """
    roots = spot_map.where(~F.col("root").isin("", "/"))
    spot_map = roots.groupBy("root").agg(F.min("spot").alias("spot"))
    if provably_small(spot_map):
        return _spot_by_depth(files_with_path, spot_map, path_col)
    parent = F.regexp_extract(F.col(path_col), r"^(?s)(.*)/", 1)
    rows = files_with_path.withColumn("__parent", F.when(F.col(path_col).contains("/"), parent))
    spots = spot_map.select(F.col("root").alias("__root"), F.col("spot").alias("__spot"))
    owners = deepest_owner(rows.select("__parent"), "__parent", spots, "__root", include_self=True).select(
        "__parent", F.col("__spot").alias("__pspot"), F.length("__root").alias("__plen")
    )
    exact = spots.select(F.col("__root").alias(path_col), F.col("__spot").alias("__xspot"))
    joined = rows.join(owners, "__parent", "left").join(bounded_broadcast(exact), path_col, "left")
    spot = F.coalesce(F.col("__xspot"), F.col("__pspot"))
    return joined.withColumn("spot", spot).drop("__parent", "__pspot", "__plen", "__xspot")


def _follow(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Rows (path, current, hops) after their shallowest link ancestor-or-self is replaced by where ``links`` lead.

    ``links`` has link_path, final, hops and any further columns, which the rows gain; they are NULL
    where ``current`` meets no link.
    """
    more = [c for c in links.columns if c not in ("link_path", "final", "hops")]
    target = links.select(F.col("link_path").alias("ancestor"), F.struct("ancestor", "final", "hops", *more).alias("__to"))
    steps = rows.select("path", "current", F.inline(ancestors("current", True))).join(bounded_broadcast(target), "ancestor")
    steps = steps.groupBy("path").agg(F.min_by("__to", "level").alias("__to"))
    moved = rows.join(steps, "path", "left")
    rest = F.expr("substring(current, length(__to.ancestor) + 1)")
    return moved.select(
        "path", F.when(F.col("__to").isNotNull(), F.concat("__to.final", rest)).otherwise(F.col("current")).alias("current"),
        (F.col("hops") + F.coalesce("__to.hops", F.lit(0))).alias("hops"), F.col("__to").isNotNull().alias("moved"),
        *[F.col(f"__to.{c}").alias(c) for c in more])


def close_links(links: DataFrame, max_hops: int = MAX_LINK_HOPS) -> DataFrame:
    """(link_path, final, hops, goes_on) for every link: where it leads in the end, and after how many links.

    Each round replaces a link's target by where that target has led so far, so that chains halve:
    the number of rounds grows with the logarithm of ``max_hops``.  A link that goes round in a
    cycle has more than ``max_hops`` hops.  ``goes_on`` tells that other links lie below the end, so that a
    path through this link may have to follow one of them next.
    """
    state = links.groupBy("link_path").agg(F.min("target").alias("final")).withColumn("hops", F.lit(1))
    state = state.checkpoint(eager=True)
    while True:
        rows = state.select(F.col("link_path").alias("path"), F.col("final").alias("current"), "hops")
        active = rows.where(F.col("hops") <= max_hops)
        after = _follow(active, state).unionByName(rows.where(F.col("hops") > max_hops).withColumn("moved", F.lit(False)))
        after = after.checkpoint(eager=True)
        state = after.select(F.col("path").alias("link_path"), F.col("current").alias("final"), F.least("hops", F.lit(max_hops + 1)).alias("hops"))
        if after.where("moved").isEmpty():
            break
    above = state.select(F.inline(ancestors("link_path", False))).select(F.col("ancestor").alias("final")).distinct()
    return state.join(above.withColumn("goes_on", F.lit(True)), "final", "left").select(
        "link_path", "final", "hops", F.coalesce("goes_on", F.lit(False)).alias("goes_on")).checkpoint(eager=True)


def resolve_links(paths: DataFrame, links: DataFrame, path_col: str = "path", max_hops: int = MAX_LINK_HOPS) -> DataFrame:
    """Resolve each distinct path through symbolic links.

    Each hop replaces the shallowest ancestor-or-self that is a link by its target,
    keeping the rest of the path.  Paths that take more than ``max_hops`` hops are
    unresolved (cycles); their hops are ``max_hops`` + 1.  Returns (path, storage_path, hops, unresolved).

    The links are closed first, so that paths meet them in one join, whatever the length of chains
    and cycles.  Only paths that reach a directory with further links below it are looked at again.
    ``links`` may also be what ``close_links`` returned, for jobs that resolve several sets of paths.
    """
    closed = links if "final" in links.columns else close_links(links, max_hops)
    start = paths.select(F.col(path_col).alias("path")).where(F.col("path").isNotNull()).distinct()
    done = _follow(start.select("path", F.col("path").alias("current"), F.lit(0).alias("hops")), closed)
    if not closed.where("goes_on").isEmpty():
        state, settled = done.checkpoint(eager=True), []
        again = F.coalesce(F.col("goes_on"), F.lit(False)) & (F.col("hops") <= max_hops)
        while not state.where(again).isEmpty():
            settled.append(state.where(~again))
            state = _follow(state.where(again).select("path", "current", "hops"), closed).checkpoint(eager=True)
        done = reduce(DataFrame.unionByName, settled, state)
    lost = F.col("hops") > max_hops
    return done.select(
        "path", F.when(~lost, F.col("current")).alias("storage_path"),
        F.least("hops", F.lit(max_hops + 1)).cast("int").alias("hops"), lost.alias("unresolved"))


def split_storage_paths(paths: DataFrame, path_col: str = "storage_path") -> DataFrame:
    """Distinct storage paths with the spot after '/archive/' and the suffix after it."""
    distinct = paths.select(F.col(path_col).alias("storage_path")).where(F.col("storage_path").isNotNull()).distinct()
    return distinct.select(
        "storage_path", storage_spot("storage_path").alias("spot"), storage_suffix("storage_path").alias("suffix")
    )


def to_archive_path(paths: DataFrame, spot_map: DataFrame, path_col: str = "storage_path") -> DataFrame:
    """Storage paths -> canonical archive paths: spot root plus suffix; NULL for unknown spots."""
    split = split_storage_paths(paths, path_col)
    roots = bounded_broadcast(spot_map.select("spot", "root"))
    joined = split.join(roots, "spot", "left")
    archive = F.when(
        F.col("root").isNotNull(),
        F.when(F.col("suffix").isNull(), F.col("root")).otherwise(F.concat_ws("/", "root", "suffix")),
    )
    return joined.select("storage_path", "spot", "suffix", archive.alias("archive_path"))


def flag_canonical_paths(paths: DataFrame, links: DataFrame, spot_map: DataFrame, path_col: str = "path") -> DataFrame:
    """Whether each distinct path equals its own archive path (resolved through links)."""
    resolved = resolve_links(paths, links, path_col)
    archive = to_archive_path(resolved.where(F.col("storage_path").isNotNull()), spot_map, "storage_path")
    joined = resolved.join(archive.select("storage_path", "archive_path"), "storage_path", "left")
    return joined.select(
        "path", "archive_path", F.coalesce(F.col("archive_path") == F.col("path"), F.lit(False)).alias("canonical")
    )


def directories_of(listing: DataFrame, links: DataFrame) -> DataFrame:
    """The distinct proper ancestors, but '/', of listed paths and links, and the links themselves."""
    parents = listing.select(parent_text("path").alias("path")).distinct()
    found = parents.select(F.inline(ancestors("path", True))).select(F.col("ancestor").alias("path"))
    linked = links.select(F.inline(ancestors("path", True))).select(F.col("ancestor").alias("path"))
    return found.unionByName(linked).where(F.col("path") != "/").distinct()
