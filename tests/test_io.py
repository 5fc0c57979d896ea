"""Readers, writers and the deposit stream: round trips and odd lines built by the tests."""

import datetime as dt
import json
import os
import re
import tempfile

from pyspark.sql import functions as F

from tessera import sinks
from tessera.plans import changes as change_jobs
from tessera.schema import flatten_info
from tessera.session import table
from tessera.sources import text
from tessera.sources.documents import read_file_documents, read_scene_documents
from tessera.sources.tape import read_tape_documents

from compare import norm


def scratch():
    return tempfile.mkdtemp(prefix="tessera-test-")


def test_line_numbers_follow_file_order_across_splits(spark):
    # Made-up log files of numbered lines, read in splits of a few kilobytes.
    folder = scratch()
    sizes = [5000, 3, 700, 1, 20000]
    for k, n in enumerate(sizes):
        with open(os.path.join(folder, f"part{k}.log"), "w") as fh:
            for i in range(n):
                fh.write(f"{i} {'x' * (i % 50)}\n" if i % 7 == 0 else f"{i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "16")
    try:
        lines = text.read_text_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 10
        rows = lines.select("log_name", "line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(r["log_name"], []).append((r["line_no"], int(r["line"].split(" ")[0])))
    assert sorted(len(v) for v in by_file.values()) == sorted(sizes)
    for numbered in by_file.values():
        assert [k for _, k in sorted(numbered)] == list(range(len(numbered)))


def test_spot_map_odd_lines(spark):
    # Made-up spot map lines: blanks, tabs, a malformed line, the excluded spot, a repeat.
    lines = spark.createDataFrame(
        [(1, "spot-a   /x/a  "), (2, ""), (3, "\tspot-b\t/x/b"), (4, "only-one"), (5, "spot-2502-backup-test /t"),
         (6, "spot-a /x/a2"), (7, "a b c")],
        "line_no int, line string",
    )
    parsed = text.read_spot_map(lines)
    assert sorted(map(tuple, parsed.rows.collect())) == [("spot-a", "/x/a2", 6), ("spot-b", "/x/b", 3)]
    assert sorted(r["line_no"] for r in parsed.rejects.collect()) == [4, 7]


def test_deposit_lines_keep_colons(spark):
    # Made-up deposit log lines: colons in path and message, a bad date, junk.
    lines = spark.createDataFrame(
        [
            ("deposit_ingest1.2025-01-02", 1, "2025-01-01 10:00:00:/a/b:c.nc:DEPOSIT:12:moved: to :DEPOSIT: x  "),
            ("deposit_ingest1.2025-01-02", 2, "2025-02-30 10:00:00:/a/x:DEPOSIT:1:msg"),
            ("deposit_ingest1.2025-01-02", 3, "junk"),
            ("deposit_ingest1.2025-01-02", 4, "2025-01-01 10:00:01:/a/y:REMOVE:0:"),
        ],
        "log_name string, line_no bigint, line string",
    )
    parsed = text.read_deposit_logs(lines)
    rows = {r["line_no"]: r for r in parsed.rows.collect()}
    assert sorted(rows) == [1, 4]
    assert rows[1]["path"] == "/a/b:c.nc" and rows[1]["action"] == "DEPOSIT" and rows[1]["size"] == 12
    assert rows[1]["message"] == "moved: to :DEPOSIT: x"
    assert rows[4]["message"] == ""
    assert sorted(r["line_no"] for r in parsed.rejects.collect()) == [2, 3]


def test_deposit_lines_are_matched_once_for_all_fields(spark):
    # Made-up deposit log lines: fields inside messages and paths, line ends, letters outside ASCII, sizes too large.
    start = "2025-01-01 10:00:00:"
    lines = [
        start + "/a:REMOVE:x:DEPOSIT:1:REMOVE:2:m", start + "/é\U0001f30a/b\n:c:MKDIR:0:\u00e9 \t\r\n", start + "::DEPOSIT:7:", start + ":DEPOSIT:7:",
        start + "/a:DEPOSIT:12", start + "/a:DEPOSIT:99999999999999999999:m", start + "/a:deposit:1:m", " " + start + "/a:DEPOSIT:1:m",
        "2025-01-01 25:00:00:/a:DEPOSIT:1:m", start + "/a:DEPOSIT:12:   ", "", "   ",
    ]
    parsed = text.read_deposit_logs(spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string").withColumn("log_name", F.lit("log")))
    matches = {n: re.match(r"(?s)(.{19}):(.+?):([A-Z_]+):([0-9]+):(.*)$", line.rstrip()) for n, line in enumerate(lines)}
    want = {n: (m[2], m[3], int(m[4]), m[5]) for n, m in matches.items() if m and n not in (5, 7, 8)}
    assert {r["line_no"]: (r["path"], r["action"], r["size"], r["message"]) for r in parsed.rows.collect()} == want
    rejects = {r["line_no"]: r["reason"] for r in parsed.rejects.collect()}
    assert rejects == {n: "invalid date or size" if n in (5, 8) else "not an event line" for n in range(len(lines)) if n not in want}
    # Once to keep the line, once to cut it.
    fields = parsed.rows.select("ts", "path", "action", "size")
    assert fields._jdf.queryExecution().executedPlan().toString().lower().count("regexp_") <= 2


def test_tape_documents_both_forms(spark):
    folder = scratch()
    # Made-up inventory documents in the full form and the batch form.
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        fh.write(json.dumps({"files": [{"path": "/a/1", "size": 3, "stage": "T"}, {"path": "/a/2", "stage": None}]}) + "\n")
        fh.write('{"/a/1": 3, "/a/\\"q": 5, "/a/1": 4}\n')
    rows = sorted(tuple(r) for r in read_tape_documents(spark, folder).collect())
    assert rows == [("batch", '/a/"q', 5, None), ("batch", "/a/1", 4, None),
                    ("full", "/a/1", 3, "T"), ("full", "/a/2", None, None)]


def test_documents_accept_partial_dates(spark):
    folder = scratch()
    # Made-up catalogue documents with partial dates and an offset.
    docs = [
        {"id": "a", "info": {"name": "n", "temporal": {"start_time": "2024-05", "end_time": "2024-05-01T10:00:00Z"}}},
        {"id": "b", "info": {"name": "m", "temporal": {"start_time": "2024-05-01T12:00:00+02:00", "end_time": "bad"}}},
        {"id": "c", "info": None},
        {"id": "d", "info": {"size": 5}},
    ]
    with open(os.path.join(folder, "docs.json"), "w") as fh:
        fh.write("\n".join(json.dumps(d) for d in docs) + "\n")
    got = {r["id"]: r for r in flatten_info(read_file_documents(spark, folder)).collect()}
    assert got["a"]["start_time"] == dt.datetime(2024, 5, 1) and got["a"]["end_time"] == dt.datetime(2024, 5, 1, 10)
    assert got["b"]["start_time"] == dt.datetime(2024, 5, 1, 10) and got["b"]["end_time"] is None
    assert got["c"]["name"] is None and got["d"]["size"] == 5


def test_scene_documents_keep_nesting_and_partial_dates(spark):
    folder = scratch()
    # Made-up scene documents: a year-only start, a missing file part, a triangle footprint.
    ring = [[[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]]
    docs = [
        {"id": "s1", "file": {"path": "/a/s1.tif", "size": 9}, "misc": {"platform": {"Satellite": "X"}},
         "parameters": [{"name": "band", "value": "red"}],
         "spatial": {"geometries": {"display": {"type": "Polygon", "coordinates": ring}}},
         "temporal": {"start_time": "2025", "end_time": "2025-03-02T01:02:03.000004Z"}},
        {"id": "s2", "temporal": None},
    ]
    with open(os.path.join(folder, "scenes.json"), "w") as fh:
        fh.write("\n".join(json.dumps(d) for d in docs) + "\n")
    got = {r["id"]: r for r in read_scene_documents(spark, folder).collect()}
    s1 = got["s1"]
    assert s1["file"]["path"] == "/a/s1.tif" and s1["file"]["size"] == 9 and s1["file"]["location"] is None
    assert s1["misc"]["platform"]["Satellite"] == "X" and s1["parameters"][0]["value"] == "red"
    assert s1["spatial"]["geometries"]["display"]["coordinates"] == ring
    assert s1["temporal"]["start_time"] == dt.datetime(2025, 1, 1)
    assert s1["temporal"]["end_time"] == dt.datetime(2025, 3, 2, 1, 2, 3, 4)
    assert got["s2"]["file"] is None and got["s2"]["temporal"] is None


def test_write_catalog_round_trip(spark, sf001):
    out = os.path.join(scratch(), "catalog")
    back = change_jobs.write_catalog(spark, sf001, target=out)
    original = flatten_info(table(spark, sf001, "file_docs"))
    assert sorted(tuple(norm(v) for v in r) for r in back.collect()) == sorted(
        tuple(norm(v) for v in r) for r in original.collect())


def test_write_refuses_own_input(spark, sf001):
    src = os.path.join(sf001, "file_docs.parquet")
    try:
        sinks.write_table(table(spark, sf001, "file_docs"), src, source=src)
    except ValueError:
        return
    raise AssertionError("write over the input was not refused")


def test_change_feed_lines(spark, sf001):
    out = os.path.join(scratch(), "feed")
    feed = change_jobs.export_change_feed(spark, sf001, index_name="files", out_dir=out, actions_per_file=50)
    batch = {r["seq"]: r for r in table(spark, sf001, "doc_changes").collect()}
    lines = {}
    for r in feed.collect():
        lines.setdefault(r["seq"], {})[r["line_no"]] = json.loads(r["line"])
    for seq, change in batch.items():
        if change["op"] not in ("index", "update", "delete"):
            assert seq not in lines
            continue
        assert lines[seq][1] == {change["op"]: {"_index": "files", "_id": change["id"]}}
        if change["op"] == "delete":
            assert set(lines[seq]) == {1}
        elif change["op"] == "update":
            assert lines[seq][2]["doc_as_upsert"] is True
            assert all(v is not None for v in lines[seq][2]["doc"]["info"].values())
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    text_lines = sum(sum(1 for _ in open(os.path.join(out, f))) for f in files)
    assert text_lines == sum(len(v) for v in lines.values())
    for f in files:
        with open(os.path.join(out, f)) as fh:
            headers = [ln for ln in fh if ln.startswith('{"index"') or ln.startswith('{"update"') or ln.startswith('{"delete"')]
        assert len(headers) <= 50


def test_size_check_sees_a_grown_table(spark):
    from tessera.session import provably_small

    folder = os.path.join(scratch(), "grows")
    spark.createDataFrame([(1,)], "k int").write.parquet(folder)
    assert provably_small(spark.read.parquet(folder), 2)
    spark.createDataFrame([(2,), (3,)], "k int").write.mode("append").parquet(folder)
    assert not provably_small(spark.read.parquet(folder), 2)


def test_few_long_texts_are_not_broadcast(spark):
    """README texts made up for the test: two short ones, and two of 40 MB."""
    from tessera.operators.records import attach_readmes

    dirs = spark.createDataFrame([("x", "/a", None)], "id string, archive_path string, readme string")
    for times, broadcast in ((1, True), (4 << 20, False)):
        texts = spark.range(2).select(F.format_string("/d%d/00README", "id").alias("path"), F.repeat(F.lit("read this."), F.col("id").cast("int") + times).alias("content"))
        plan = attach_readmes(dirs, texts)._jdf.queryExecution().optimizedPlan().toString()
        assert ("strategy=broadcast" in plan) == broadcast
