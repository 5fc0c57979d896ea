"""Deposit logs applied as a stream, against plain Python over the same lines."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.plans import inputs
from tessera.streaming import activity, history

from archive_rules import deposit_events, finished_logs, path_id, rows, spot_map, spot_of
from compare import norm
from table_folders import data_dir

LINES = "log_name string, line_no bigint, line string"


def land(spark, lines, folder, parts, seed=0):
    """Write the lines of whole logs into ``parts`` files, in an order of their own."""
    names = sorted({r["log_name"] for r in lines})
    random.Random(seed).shuffle(names)
    for k in range(parts):
        some = set(names[k::parts])
        chosen = [(r["log_name"], r["line_no"], r["line"]) for r in lines if r["log_name"] in some]
        spark.createDataFrame(chosen, LINES).coalesce(1).write.mode("append").parquet(folder)


def as_rows(df):
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


def expected_dirs(path):
    columns = ["id", "path", "archive_path", "dir", "depth", "link", "type", "title", "url", "record_type", "readme"]
    stored = {r["id"]: r for r in rows(path, "dir_docs")}
    out, last = dict(stored), {}
    for _, _, _, name, action, _ in sorted(deposit_events(finished_logs(rows(path, "deposit_lines")))):
        if action in ("MKDIR", "SYMLINK", "RMDIR"):
            last[name] = action
    for name, action in last.items():
        key = path_id(name)
        out.pop(key, None)
        if action != "RMDIR":
            old = stored.get(key, dict.fromkeys(columns))
            out[key] = old | {"id": key, "path": name, "dir": name.split("/")[-1], "depth": name.count("/"), "type": "dir",
                              "link": action == "SYMLINK", "archive_path": name if action == "MKDIR" else old["archive_path"]}
    assert set(last.values()) == {"MKDIR", "SYMLINK", "RMDIR"}
    return {tuple(r[c] for c in columns) for r in out.values()}


def expected_activity(path, lines):
    spots, seen, out = spot_map(path), set(), {}
    for ts, _, _, name, action, size in deposit_events(lines):
        if action in ("DEPOSIT", "REMOVE") and (ts, name, action, size) not in seen:
            seen.add((ts, name, action, size))
            counts = out.setdefault((ts.date(), spot_of(name, spots)), [0, 0, 0])
            counts[0 if action == "DEPOSIT" else 2] += 1
            counts[1] += size if action == "DEPOSIT" else 0
    return {(*key, *counts) for key, counts in out.items()}


def test_activity_counts_each_event_once_on_its_day(spark, tmp_path):
    path = data_dir("odd")
    lines = rows(path, "deposit_lines")
    spots = inputs.spot_map(spark, path)
    # Every log arrives a second time under another name, as a copied log would.
    copies = [r | {"log_name": "copy." + r["log_name"]} for r in lines]
    args = (spark, f"{tmp_path}/landing", spots, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    land(spark, lines[::2], f"{tmp_path}/landing", 2)
    activity.count_landed(*args, files_per_batch=1)
    assert as_rows(activity.daily_activity(spark, f"{tmp_path}/out")) == expected_activity(path, lines[::2])
    land(spark, lines[1::2] + copies, f"{tmp_path}/landing", 2, seed=3)
    activity.count_landed(*args, files_per_batch=1)
    want = expected_activity(path, lines)
    assert as_rows(activity.daily_activity(spark, f"{tmp_path}/out")) == want
    # Nothing is counted again without the checkpoint of the stream either: its batches are known.
    activity.count_landed(*args[:4], f"{tmp_path}/lost-checkpoint", files_per_batch=1)
    assert as_rows(activity.daily_activity(spark, f"{tmp_path}/out")) == want


def expected_lives(events):
    out, seen, by_path = set(), set(), {}
    for ts, log, line, name, action, size in sorted(events):
        if action in ("DEPOSIT", "REMOVE") and (ts, name, action, size) not in seen:
            seen.add((ts, name, action, size))
            by_path.setdefault(name, []).append((ts, action, size))
    for name, happened in by_path.items():
        life, open_life = 0, None
        for ts, action, size in happened:
            if open_life is None:
                life, open_life = life + 1, [None, None, 0, None]
            if action == "DEPOSIT":
                open_life = [open_life[0] or ts, None, open_life[2] + 1, size]
            else:
                out.add((name, life, open_life[0], ts, *open_life[2:]))
                open_life = None
        if open_life:
            out.add((name, life, *open_life))
    return out


def test_lives_of_files(spark, tmp_path):
    lines = finished_logs(rows(data_dir("odd"), "deposit_lines"))
    # Made-up events of one file: a removal without deposit, a rewrite, a repeated line, and a late log.
    more = ["2025-01-01 00:00:00:/f:REMOVE:0:", "2025-01-02 00:00:00:/f:DEPOSIT:5:a", "2025-01-02 00:00:00:/f:DEPOSIT:5:a",
            "2025-01-03 00:00:00:/f:DEPOSIT:7:", "2025-01-04 00:00:00:/f:REMOVE:0:", "2025-01-05 00:00:00:/f:DEPOSIT:9:"]
    lines = lines + [{"log_name": "deposit_ingest1.20250106", "line_no": n, "line": line} for n, line in enumerate(more)]
    late = [{"log_name": "deposit_ingest1.20250107", "line_no": 0, "line": "2025-01-02 12:00:00:/f:REMOVE:0:"}]
    args = (spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    for new, known in ((lines, lines), (late, lines + late)):
        land(spark, new, f"{tmp_path}/landing", 1 if new is late else 3)
        history.record_landed(*args, files_per_batch=1)
        assert as_rows(history.file_lives(spark, f"{tmp_path}/out")) == expected_lives(deposit_events(known))
    assert history.file_lives(spark, f"{tmp_path}/out").where(F.col("path") == "/f").count() == 4
