"""Keyed changes to a document table: replace, partial upsert, delete, in sequence order.

A change batch (seq, id, op, doc) is folded per id with one grouped aggregation:
the last whole-document change ("index" or "delete") resets the id, and every
later "update" patches leaves, the newest non-NULL value of each leaf winning.
That fold equals applying the changes one by one, but is a partial aggregation
(skew-safe, no per-id sort) and the catalogue is touched by a single join on id.
When the folded batch is provably small it is broadcast, so the catalogue is
never shuffled; otherwise one full outer shuffle join on id does all the work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.schema import INFO_SCALARS, PHENOMENA_TYPE, info_struct
from tessera.session import BROADCAST_ROW_LIMIT, bounded_broadcast, provably_small

RESET_OPS = ["index", "delete"]
KNOWN_OPS = ["index", "update", "delete"]

# Leaves of a file document as (output name, path inside the doc struct).
INFO_LEAVES = [(c, c) for c in INFO_SCALARS] + [
    ("phenomena", "phenomena"),
    ("start_time", "temporal.start_time"),
    ("end_time", "temporal.end_time"),
]


def merge_by_id(
    table: DataFrame, patch: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT, small: bool | None = None
) -> DataFrame:
    """``table`` full-outer-joined with ``patch`` (one row per id) on ``id``.

    Rows of ``table`` gain the patch's columns (NULL when not patched); patch ids
    absent from ``table`` come as rows whose table columns are NULL.  A provably
    small patch is broadcast, so the table is read in place and never shuffled;
    otherwise this is one full outer shuffle join.  ``small`` passes a size
    decision the caller already proved, so the patch is not counted again.
    """
    if small is None:
        small = provably_small(patch, broadcast_limit)
    if not small:
        return table.join(patch, "id", "full")
    small = F.broadcast(patch)
    existing = table.join(small, "id", "left")
    known = table.select("id").join(small.select("id"), "id", "left_semi")
    fresh = patch.join(known, "id", "left_anti")
    return existing.unionByName(fresh, allowMissingColumns=True)


def fold_changes(changes: DataFrame, doc: str = "doc") -> DataFrame:
    """One row per id summarising its changes in seq order.

    Columns: id, reset_seq, reset_op, reset_doc, last_update_seq and, per leaf,
    ``u_<leaf>`` (newest non-NULL patched value) and ``s_<leaf>`` (its seq).
    Ops other than index, update and delete change nothing.
    """
    op, seq = F.col("op"), F.col("seq")
    is_reset = op.isin(RESET_OPS)
    is_update = op == "update"
    aggs = [
        F.max(F.when(is_reset, seq)).alias("reset_seq"),
        F.max_by(op, F.when(is_reset, seq)).alias("reset_op"),
        F.max_by(F.col(doc), F.when(is_reset, seq)).alias("reset_doc"),
        F.max(F.when(is_update, seq)).alias("last_update_seq"),
    ]
    for name, path in INFO_LEAVES:
        leaf = F.col(f"{doc}.{path}")
        supplied = is_update & leaf.isNotNull()
        aggs.append(F.max_by(leaf, F.when(supplied, seq)).alias(f"u_{name}"))
        aggs.append(F.max(F.when(supplied, seq)).alias(f"s_{name}"))
    return changes.where(op.isin(KNOWN_OPS)).groupBy("id").agg(*aggs)


def _new_info(base_present: Column, base_info: Column) -> tuple[Column, Column]:
    """(present, info) after the folded changes, given the stored state."""
    reset = F.col("reset_seq")
    has_reset = reset.isNotNull()
    start_present = F.when(has_reset, F.col("reset_op") == "index").otherwise(base_present)
    start_info = F.when(has_reset, F.when(F.col("reset_op") == "index", F.col("reset_doc"))).otherwise(base_info)
    updated = F.col("last_update_seq").isNotNull() & (~has_reset | (F.col("last_update_seq") > reset))
    present = start_present | updated

    def newer(name: str) -> Column:
        return F.col(f"s_{name}").isNotNull() & (~has_reset | (F.col(f"s_{name}") > reset))

    def stored(path: str) -> Column:
        value = start_info
        for part in path.split("."):
            value = value.getField(part)
        return value

    def leaf(name: str, path: str) -> Column:
        return F.when(newer(name), F.col(f"u_{name}")).otherwise(stored(path))

    any_leaf = F.lit(False)
    for name, _ in INFO_LEAVES:
        any_leaf = any_leaf | newer(name)
    scalars = [leaf(c, c).alias(c) for c in INFO_SCALARS]
    phen = leaf("phenomena", "phenomena").cast(PHENOMENA_TYPE).alias("phenomena")
    start_t, end_t = leaf("start_time", "temporal.start_time"), leaf("end_time", "temporal.end_time")
    temporal = F.when(
        start_info.getField("temporal").isNotNull() | start_t.isNotNull() | end_t.isNotNull(),
        F.struct(start_t.alias("start_time"), end_t.alias("end_time")),
    ).alias("temporal")
    merged = F.struct(*scalars, phen, temporal)
    info = F.when(~present, F.lit(None)).when(start_info.isNull() & ~any_leaf, F.lit(None)).otherwise(merged)
    return present, info


def apply_changes(
    files: DataFrame, changes: DataFrame, doc: str = "doc", broadcast_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """The catalogue (id, info) after applying ``changes`` in seq order.

    'index' sets the whole document, 'update' patches non-NULL leaves (structs
    merge, arrays are replaced, an absent id is inserted from the patch), 'delete'
    removes the id (unknown ids are ignored); other ops change nothing.  The
    folded batch is broadcast only when the batch has at most ``broadcast_limit`` rows
    and its documents are small together.
    """
    folded = fold_changes(changes, doc).withColumn("__touched", F.lit(True))
    cat = files.select("id", "info", F.lit(True).alias("__stored"))
    # The fold has at most one row per change, so bounding the raw batch (a
    # scan that stops early) bounds it without running the fold twice.
    joined = merge_by_id(cat, folded, small=provably_small(changes.select("id", doc), broadcast_limit))
    present, info = _new_info(F.coalesce(F.col("__stored"), F.lit(False)), F.col("info"))
    touched = F.coalesce(F.col("__touched"), F.lit(False))
    return joined.select(
        "id",
        F.when(touched, info).otherwise(F.col("info")).alias("info"),
        F.when(touched, present).otherwise(F.lit(True)).alias("__present"),
    ).where("__present").drop("__present")


# Changes of one id are ordered within seq ranges of this width, so no window
# partition holds more than this many rows however many changes one id has.
SEQ_BUCKET = 1 << 16


def change_outcomes(files: DataFrame, changes: DataFrame, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Per change (seq, id, op, outcome, reason), each seeing the effect of earlier ones.

    Presence before a change is the effect of the id's previous index, update or
    delete, else whether the catalogue held the id.  The scan is two-level so a
    hot id never lands whole in one task: inside each (id, seq range) a window
    finds the previous effect; across ranges a window over the per-range
    summaries (one row per range) carries the last effect forward.  Catalogue
    presence is joined to those summaries, not to every change.
    """
    effect = F.when(F.col("op").isin("index", "update"), F.lit(True)).when(F.col("op") == "delete", F.lit(False))
    staged = changes.select(
        "seq", "id", "op", effect.alias("__eff"), F.floor(F.col("seq") / F.lit(bucket_width)).alias("__bucket")
    )
    inner = Window.partitionBy("id", "__bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = staged.withColumn("__prev", F.last("__eff", ignorenulls=True).over(inner))
    summaries = staged.groupBy("id", "__bucket").agg(
        F.max_by("__eff", F.when(F.col("__eff").isNotNull(), F.col("seq"))).alias("__last")
    )
    ids = summaries.select("id").distinct()
    known = files.select("id").join(bounded_broadcast(ids), "id", "left_semi").withColumn("__known", F.lit(True))
    outer = Window.partitionBy("id").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.join(known, "id", "left").select(
        "id", "__bucket",
        F.coalesce(F.last("__last", ignorenulls=True).over(outer), F.coalesce(F.col("__known"), F.lit(False)))
        .alias("__carry"),
    )
    joined = with_prev.join(carried, ["id", "__bucket"], "left")
    before = F.coalesce(F.col("__prev"), F.col("__carry"))
    with_before = joined.withColumn("__before", before)
    outcome = (
        F.when((F.col("op") == "index") & F.col("__before"), F.lit("replaced"))
        .when(F.col("op") == "index", F.lit("created"))
        .when((F.col("op") == "update") & F.col("__before"), F.lit("updated"))
        .when(F.col("op") == "update", F.lit("created"))
        .when((F.col("op") == "delete") & F.col("__before"), F.lit("deleted"))
        .when(F.col("op") == "delete", F.lit("not_found"))
        .otherwise(F.lit("failed"))
    )
    reason = F.when(outcome == "failed", F.concat(F.lit("unknown op: "), F.coalesce(F.col("op"), F.lit("NULL"))))
    return with_before.select("seq", "id", "op", outcome.alias("outcome"), reason.alias("reason"))


def change_report(outcomes: DataFrame) -> DataFrame:
    """Counts per outcome that occurs."""
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def failed_changes(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == "failed").select("seq", "id", "reason")


def replace_documents(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Whole-document inserts or replacements ('index' changes only); the latest per id wins."""
    return apply_changes(files, changes.where(F.col("op") == "index"))


def upsert_documents(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Partial updates ('update' changes only), inserting absent ids from their patches."""
    return apply_changes(files, changes.where(F.col("op") == "update"))


def delete_documents(files: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalogue without ids named by 'delete' changes; unknown ids are ignored."""
    deleted = changes.where(F.col("op") == "delete").select("id").distinct()
    return files.join(bounded_broadcast(deleted), "id", "left_anti")


def set_field(files: DataFrame, values: DataFrame, field: str, insert: bool = False) -> DataFrame:
    """The catalogue (id, info) with one field of ``info`` set from ``values`` (id, value), which has one row per id.

    The catalogue meets the values in one join on id; no change is folded.  Ids that the catalogue
    lacks are ignored, or become documents with this field alone if ``insert``.
    """
    given = values.select("id", F.col("value").alias("__value")).where(F.col("__value").isNotNull())
    stored = files.select("id", "info")
    joined = merge_by_id(stored, given) if insert else stored.join(bounded_broadcast(given), "id", "left")
    value, info = F.col("__value"), F.col("info")
    changed = F.when(info.isNull(), info_struct(**{field: value})).otherwise(info.withField(field, value))
    return joined.select("id", F.when(value.isNotNull(), changed).otherwise(info).alias("info"))


def patches(ids: Column, doc: Column, seq: Column | None = None) -> list[Column]:
    """Columns of an 'update' change batch built from id and doc expressions."""
    return [
        (seq if seq is not None else F.lit(0).cast("bigint")).alias("seq"),
        ids.alias("id"),
        F.lit("update").alias("op"),
        doc.alias("doc"),
    ]


def upsert_by_key(
    files: DataFrame,
    records: DataFrame,
    file_key: Column,
    record_key: str,
    make_doc: Callable[[DataFrame], Column],
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge records into the catalogue by a business key.

    Records whose key matches catalogue documents patch those documents under their
    own ids; new keys get the id SHA-1(key).  ``make_doc`` builds the patch struct
    from a record frame, whose ``__known`` column tells matched keys from new ones.  ``preprocess`` runs on the batch after ids are assigned
    and before it is applied (identity by default).  One patch per key.
    """
    from tessera.functions.paths import path_id

    keyed = files.select("id", file_key.alias("__key")).where(F.col("__key").isNotNull())
    recs = records.withColumnRenamed(record_key, "__key")
    matched = recs.join(keyed, "__key", "left").withColumn("__known", F.col("id").isNotNull())
    with_ids = matched.withColumn("id", F.coalesce(F.col("id"), path_id("__key")))
    batch = with_ids.select(*patches(F.col("id"), make_doc(with_ids)), "__key")
    if preprocess is not None:
        batch = preprocess(batch)
    return apply_changes(files, batch.drop("__key"))
