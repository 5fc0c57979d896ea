"""Moving a record across the directory catalogue, against a row-by-row Python version."""

import hashlib
import tempfile

import pytest

from tessera.plans import records as record_jobs
from tessera.session import table

from table_folders import data_dir


def nearest(path, recs):
    """The nearest record at or above ``path`` with a usable title, as (title, url, type)."""
    best = None
    for rpath, rec in recs.items():
        if path == rpath or path.startswith(rpath + "/"):
            if best is None or len(rpath) > len(best):
                best = rpath
    if best is None:
        return None
    title, url, kind = recs[best]
    if title is None or title == "":
        return None
    return title, url, kind.lower() if kind is not None else None


def under(path, root):
    return path is not None and (path == root or path.startswith(root + "/"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_move_record_matches_row_by_row(spark, folder):
    base = data_dir(folder)
    rec = record_jobs.chosen_record(spark, base)
    assert rec.url and rec.path
    got = {r["id"]: tuple(r) for r in record_jobs.move_record(spark, base, out_dir=tempfile.mkdtemp() + "/out").collect()}

    recs = {}
    for r in table(spark, base, "record_map").collect():
        key = r["path"].rstrip("/")
        recs[key] = max(recs.get(key, (None, None, None)), (r["title"], r["url"], r["record_type"]),
                        key=lambda t: tuple((v is not None, v or "") for v in t))
    rows = {r["id"]: [r["id"], r["path"], r["archive_path"], r["title"], r["url"], r["record_type"]]
            for r in table(spark, base, "dir_docs").collect()}
    p = rec.path.rstrip("/")
    vacated = [k for k, r in rows.items() if r[4] == rec.url and not under(r[2], p)]
    for r in rows.values():
        if r[4] == rec.url:
            r[3] = r[4] = r[5] = None
        if under(r[2], p):
            r[3], r[4], r[5] = rec.title, rec.url, "dataset"
    for k in vacated:
        found = nearest(rows[k][2], recs) if rows[k][2] is not None else None
        if found:
            rows[k][3], rows[k][4], rows[k][5] = found
    parts = p.split("/")
    for i in range(1, len(parts)):
        anc = "/".join(parts[:i])
        if anc in ("", "/"):
            continue
        found = nearest(anc, recs)
        if not found:
            continue
        key = hashlib.sha1(anc.encode("utf-8")).hexdigest()
        row = rows.setdefault(key, [key, anc, None, None, None, None])
        row[3], row[4], row[5] = found
    assert got == {k: tuple(v) for k, v in rows.items()}


DIR_DDL = ("id string, path string, archive_path string, dir string, depth int, link boolean, type string, "
           "title string, url string, record_type string, readme string")


def made_up_dirs(spark):
    # Made-up directory rows and records: a dataset with three directories, a look-alike sibling.
    paths = ["/d", "/d/set", "/d/set/a", "/d/set/a/b", "/d/setx", "/e"]
    rows = [(hashlib.sha1(p.encode()).hexdigest(), p, p, p.rsplit("/", 1)[-1], p.count("/"), False, "dir",
             "Old" if p.startswith("/d/set/") or p == "/d/set" else None,
             "u1" if p.startswith("/d/set/") or p == "/d/set" else None,
             "dataset" if p.startswith("/d/set/") or p == "/d/set" else None, None) for p in paths]
    dirs = spark.createDataFrame(rows, DIR_DDL)
    recs = spark.createDataFrame(
        [("/d/", "Collection \"D\"", "u0", "Collection"), ("/d/set", "Set", "u1", "DATASET"), ("/e", "", "u2", "x")],
        "path string, title string, url string, record_type string",
    )
    return dirs, recs


def test_record_scenarios(spark):
    from tessera.operators import records

    dirs, recs = made_up_dirs(spark)

    retitled = {r["path"]: r["title"] for r in records.retitle_record(dirs, "u1", "New").collect()}
    assert retitled["/d/set/a"] == "New" and retitled["/d/setx"] is None

    remaining = {r["url"] for r in records.delete_by_record(dirs, "u1").collect()}
    assert "u1" not in remaining and None in remaining

    tagged = {r["path"]: (r["title"], r["url"], r["record_type"])
              for r in records.tag_dataset(dirs, recs, "u9", "/d/setx/", "Nine").collect()}
    assert tagged["/d/setx"] == ("Nine", "u9", "dataset")
    assert tagged["/d/set/a"] == ("Old", "u1", "dataset")
    assert tagged["/d"] == ('Collection "D"', "u0", "collection")

    found = {r["path"]: r["title"] for r in records.lookup_records(dirs, recs).collect()}
    assert found["/d/set/a/b"] == "Set" and found["/d/setx"] == 'Collection "D"' and "/e" not in found

    moved = {r["path"]: (r["title"], r["url"]) for r in records.move_record(dirs, recs, "u1", "/d/set/a", "Moved").collect()}
    assert moved["/d/set/a/b"] == ("Moved", "u1") and moved["/d/set/a"] == ("Moved", "u1")
    assert moved["/d/set"] == ("Set", "u1")
