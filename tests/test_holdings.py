"""What datasets hold, worked out file by file in plain Python."""

import datetime as dt
import json
import re

import pytest

from tessera import sinks
from tessera.plans import audit, holdings, inputs

from archive_rules import listed_paths, rows
from compare import norm
from table_folders import data_dir

FOLDERS = ["sf0.01", "odd"]


def files_by_url(path):
    """[(url, info)] of every catalogued file, and {url: greatest title}."""
    records, titles, out = {}, {}, []
    for r in rows(path, "record_map"):
        key, new = r["path"].rstrip("/"), (r["title"], r["url"])
        if key not in records or [(v is not None, v or "") for v in new] > [(v is not None, v or "") for v in records[key]]:
            records[key] = new
    for title, url in records.values():
        if title and url is not None:
            titles[url] = max(title, titles.get(url, ""))
    for r in rows(path, "file_docs"):
        info, url = r["info"] or {}, None
        if info.get("directory") is not None:
            parts = info["directory"].split("/")
            hit = next((a for i in range(len(parts), 0, -1) if (a := "/".join(parts[:i])) in records), None)
            title, url = records.get(hit, (None, None))
            url = url if title else None
        out.append((url, info))
    return out, titles


def times(info):
    return [norm(t) for t in ((info.get("temporal") or {}).get(k) for k in ("start_time", "end_time"))]


def period(infos):
    starts, ends = zip(*map(times, infos), strict=True) if infos else ((), ())
    return min((t for t in starts if t), default=None), max((t for t in ends if t), default=None)


def as_rows(df):
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dataset_holdings(spark, folder):
    path = data_dir(folder)
    files, titles = files_by_url(path)
    want = set()
    for url in {*titles, None}:
        infos = [i for u, i in files if u == url]
        taped = sum(i["size"] or 0 for i in infos if i.get("location") == "on_tape")
        want.add((url, titles.get(url), len(infos), sum(i.get("size") or 0 for i in infos), taped, *period(infos)))
    assert as_rows(holdings.dataset_holdings(spark, path)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_variable_inventory(spark, folder):
    path, held = data_dir(folder), {}
    for url, info in files_by_url(path)[0]:
        for variable in {p["agg_string"] for p in info.get("phenomena") or [] if p and p["agg_string"] is not None}:
            held.setdefault((url, variable), []).append(info)
    want = {(*key, len(infos), sum(i["size"] or 0 for i in infos), *period(infos)) for key, infos in held.items()}
    assert as_rows(holdings.variable_inventory(spark, path)) == want and want


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("days", [1, 40])
def test_dataset_time_gaps(spark, folder, days):
    path, covered, want = data_dir(folder), {}, set()
    for url, info in files_by_url(path)[0]:
        start, end = times(info)
        if url is not None and start:
            covered.setdefault(url, []).append((start, max(start, end or start)))
    for url, periods in covered.items():
        last = None
        for start, end in sorted(periods):
            if last and start - last > dt.timedelta(days=days):
                want.add((url, last, start))
            last = max(last or end, end)
    assert as_rows(holdings.dataset_time_gaps(spark, path, days)) == want and want


@pytest.mark.parametrize("folder", FOLDERS)
def test_collection_gaps(spark, folder, tmp_path):
    path, rules, want = data_dir(folder), {}, set()
    indexed = {(r["file"] or {}).get("path") for r in rows(path, "scene_docs")}
    for r in rows(path, "rule_config"):
        rules.setdefault(r["namespace"], {})[r["group_name"]] = {"files": r["roots"], "metadata_pattern": r["metadata_pattern"]}
        for p in listed_paths(path) - indexed if r["metadata_pattern"] is not None else ():
            under = any(p == root or p.startswith(root + "/") for root in r["roots"] or [] if root is not None)
            if under and re.match(r["metadata_pattern"], p.split("/")[-1]):
                want.add((r["namespace"], r["group_name"], p))
    (tmp_path / "rules.json").write_text(json.dumps(rules, indent=1))
    out = str(tmp_path / "out")
    got = holdings.collection_gaps(spark, str(tmp_path / "rules.json"), inputs.listed_paths(spark, path), inputs.scene_docs(spark, path), out)
    assert as_rows(got) == want and want
    lines = sinks.read_lines(spark, f"{out}/paths", ["namespace", "group_name"]).collect()
    assert sorted(map(tuple, lines)) == sorted(want)
    missing = {(r["namespace"], r["group_name"]): r["n_out"] for r in audit.collection_coverage(spark, path).collect() if r["n_out"]}
    assert missing == {key: sum(w[:2] == key for w in want) for key in {w[:2] for w in want}}
