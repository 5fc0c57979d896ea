"""The archive's text files and rules in plain Python, for tests that work out results row by row."""

import datetime as dt
import hashlib
import os
import re

import pyarrow.parquet as pq

SPACE = " \t\n\x0b\x0c\r"


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def path_id(path):
    return hashlib.sha1(path.encode("utf-8")).hexdigest()


def spot_map(folder):
    out = {}
    for r in sorted(rows(folder, "spot_lines"), key=lambda r: r["line_no"]):
        fields = re.split(r"[ \t\n\x0b\x0c\r]+", r["line"].strip(SPACE))
        if len(fields) == 2 and fields[0] != "spot-2502-backup-test":
            out[fields[0]] = fields[1]
    return out


def spot_of(path, spots):
    roots = [(len(root), spot) for spot, root in spots.items() if root != "/" and (path == root or path.startswith(root + "/"))]
    return max(roots)[1] if roots else None


def listed_paths(folder):
    return {p for r in rows(folder, "path_lists") if (p := r["line"].rstrip(" \t\r\n"))}


def instant(text):
    if not re.match(r"\s*\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        when = dt.datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    return when.replace(tzinfo=when.tzinfo or dt.timezone.utc)


def manifests(folder, newest):
    """{(spot, log): {path: (algorithm, md5, size, mtime)}} of each mapped spot's newest logs."""
    spots, logs = spot_map(folder), {}
    for r in sorted(rows(folder, "manifest_lines"), key=lambda r: r["line_no"]):
        logs.setdefault(r["spot"], {}).setdefault(r["log_name"], []).append(r["line"])
    out = {}
    for spot, by_name in logs.items():
        for name in sorted(by_name, key=str.encode)[-newest:] if spot in spots else []:
            found = out.setdefault((spot, name), {})
            for line in by_name[name]:
                fields = line.strip(SPACE).split("|")
                if not line.startswith("#") and len(fields) == 5:
                    size = int(fields[3]) if re.fullmatch(r"[+-]?[0-9]+", fields[3]) else None
                    found[f"{spots[spot]}/{fields[0]}"] = (fields[1], fields[2], size, instant(fields[4]))
    return out


EVENT = re.compile(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}):(.+?):([A-Z_]+):(\d+):(.*)", re.DOTALL)


def deposit_events(lines):
    """(ts, log_name, line_no, path, action, size) of every event line."""
    out = []
    for r in lines:
        if found := EVENT.fullmatch(r["line"].rstrip(SPACE)):
            try:
                ts = dt.datetime.strptime(found[1], "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            out.append((ts, r["log_name"], r["line_no"], found[2], found[3], int(found[4])))
    return out


def finished_logs(lines):
    """The lines of the main stream's logs but its newest."""
    names = [r["log_name"] for r in lines if r["log_name"].split(".")[0] == "deposit_ingest1"]
    newest = max(names, key=str.encode, default=None)
    return [r for r in lines if r["log_name"] in set(names) - {newest}]
