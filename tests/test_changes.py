"""Change batches: the one-aggregation fold equals applying changes one by one in seq order."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tessera.operators import changes as ch
from tessera.schema import FILE_DOC_DDL, flatten_info
from tessera.session import table

from compare import norm

LEAVES = ["name", "name_auto", "directory", "size", "md5", "location", "type", "format", "spot_name", "phenomena"]


def merge(stored, patch):
    out = dict(stored) if stored else {k: None for k in patch}
    for key, value in patch.items():
        if value is None:
            continue
        out[key] = merge(out.get(key), value) if isinstance(value, dict) else value
    return out


def apply_sequentially(docs, batch):
    state = dict(docs)
    outcomes = []
    for seq, key, op, doc in sorted(batch, key=lambda r: r[0]):
        present = key in state
        if op == "index":
            state[key] = doc
            outcomes.append((seq, "replaced" if present else "created"))
        elif op == "update":
            state[key] = merge(state.get(key), doc or {})
            outcomes.append((seq, "updated" if present else "created"))
        elif op == "delete":
            state.pop(key, None)
            outcomes.append((seq, "deleted" if present else "not_found"))
        else:
            outcomes.append((seq, "failed"))
    return state, outcomes


def flat(key, info):
    if info is None:
        return (key,) + (None,) * (len(LEAVES) + 2)
    temporal = info.get("temporal") or {}
    return tuple(norm(v) for v in (key, *[info.get(c) for c in LEAVES],
                                  temporal.get("start_time"), temporal.get("end_time")))


def as_dicts(rows, doc_col):
    return [(r["seq"], r["id"], r["op"], r[doc_col].asDict(recursive=True) if r[doc_col] else None) for r in rows]


def check(spark, files, batch):
    docs = {r["id"]: (r["info"].asDict(recursive=True) if r["info"] else None) for r in files.collect()}
    expected_state, expected_outcomes = apply_sequentially(docs, as_dicts(batch.collect(), "doc"))
    want = sorted(flat(k, v) for k, v in expected_state.items())
    # A limit of 0 forces the shuffle join taken by batches too large to broadcast.
    for limit in (ch.BROADCAST_ROW_LIMIT, 0):
        applied = ch.apply_changes(files, batch, broadcast_limit=limit)
        got = sorted(tuple(norm(v) for v in r) for r in flatten_info(applied).collect())
        assert got == want
    for width in (ch.SEQ_BUCKET, 2):
        outcomes = sorted((r["seq"], r["outcome"]) for r in ch.change_outcomes(files, batch, width).collect())
        assert outcomes == sorted(expected_outcomes)


def test_batch_over_catalogue(spark, sf001):
    check(spark, table(spark, sf001, "file_docs"), table(spark, sf001, "doc_changes"))


def test_odd_batch(spark):
    # Made-up documents and changes covering re-creation, partial patches and unknown ops.
    t0 = dt.datetime(2024, 1, 1, 12, 0)
    t1 = dt.datetime(2025, 6, 30, 23, 59, 59, 999999)
    phen = [{"names": ["a", "b"], "units": "K", "standard_name": None, "var_id": "t", "agg_string": None}]
    files = spark.createDataFrame(
        [
            ("a", {"name": "x.nc", "directory": "/d", "size": 5, "md5": "", "phenomena": phen,
                   "temporal": {"start_time": t0, "end_time": None}}),
            ("b", None),
            ("c", {"name": "c", "md5": "ABC"}),
        ],
        FILE_DOC_DDL,
    )
    batch = spark.createDataFrame(
        [
            (1, "a", "update", {"size": 7, "temporal": {"start_time": None, "end_time": t1}}),
            (2, "a", "delete", None),
            (3, "a", "update", {"md5": "f00"}),
            (4, "b", "update", {"location": "on_disk"}),
            (5, "c", "index", {"name": "c2"}),
            (6, "c", "update", {"phenomena": [], "name": None}),
            (7, "d", "delete", None),
            (8, "e", "update", {"name": "new"}),
            (9, "e", "bogus", {"name": "zzz"}),
            (10, "e", "update", {"size": 0}),
            (11, "c", "update", {"temporal": {"start_time": t0, "end_time": None}}),
        ],
        f"seq bigint, id string, op string, doc {FILE_DOC_DDL.split(' ', 3)[-1]}",
    )
    check(spark, files, batch)


def test_apply_twice_equals_once(spark, sf001):
    files = table(spark, sf001, "file_docs")
    batch = table(spark, sf001, "doc_changes").where(F.col("op") == "index")
    once = ch.replace_documents(files, batch)
    twice = ch.replace_documents(once, batch)
    assert sorted(map(tuple, flatten_info(once).collect())) == sorted(map(tuple, flatten_info(twice).collect()))


def test_merge_by_id_same_rows_either_way(spark):
    # Made-up table and patch: patched, unpatched and new ids.
    table_df = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "id string, v int")
    patch = spark.createDataFrame([("b", "x"), ("d", "y"), ("c", None)], "id string, p string")
    want = sorted([("a", 1, None), ("b", 2, "x"), ("c", None, None), ("d", None, "y")], key=str)
    for limit in (ch.BROADCAST_ROW_LIMIT, 0):
        got = ch.merge_by_id(table_df, patch, broadcast_limit=limit).select("id", "v", "p").collect()
        assert sorted(map(tuple, got), key=str) == want


def test_upsert_with_preprocess_only_adds_formats(spark, sf001):
    import re

    from tessera.functions.paths import FORMAT_RULES
    from tessera.plans import changes as change_jobs

    def rule_format(path):
        for pattern, name in FORMAT_RULES:
            if re.search(pattern, path):
                return name
        return None

    plain = {r["id"]: r.asDict() for r in change_jobs.upsert_by_key(spark, sf001).collect()}
    pre = {r["id"]: r.asDict() for r in change_jobs.upsert_with_preprocess(spark, sf001).collect()}
    assert set(plain) == set(pre)
    keys = {}
    for r in table(spark, sf001, "tape_files").where(F.col("path").isNotNull()).select("path").distinct().collect():
        keys[r["path"]] = True
    by_path = {}
    for r in table(spark, sf001, "file_docs").collect():
        info = r["info"]
        if info and info["directory"] is not None and info["name"] is not None:
            by_path.setdefault(f"{info['directory']}/{info['name']}", []).append(r["id"])
    patched = {}
    for path in keys:
        for key_id in by_path.get(path, [hashlib.sha1(path.encode("utf-8")).hexdigest()]):
            patched[key_id] = path
    formats = set()
    for key_id, row in pre.items():
        other = dict(plain[key_id])
        # A path no rule matches supplies no format, so the stored one stays.
        want_format = (rule_format(patched[key_id]) if key_id in patched else None) or other["format"]
        formats.add(want_format)
        assert row.pop("format") == want_format, key_id
        other.pop("format")
        assert row == other, key_id
    assert len(formats - {None}) >= 2


def test_single_kind_batches(spark, sf001):
    files = table(spark, sf001, "file_docs")
    batch = table(spark, sf001, "doc_changes")
    docs = {r["id"]: (r["info"].asDict(recursive=True) if r["info"] else None) for r in files.collect()}
    for op, job in (("index", ch.replace_documents), ("update", ch.upsert_documents), ("delete", ch.delete_documents)):
        only = batch.where(F.col("op") == op)
        state, _ = apply_sequentially(docs, as_dicts(only.collect(), "doc"))
        got = sorted(tuple(norm(v) for v in r) for r in flatten_info(job(files, batch)).collect())
        assert got == sorted(flat(k, v) for k, v in state.items()), op
