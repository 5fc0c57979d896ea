import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tessera.llm import prefix_trie as tries
from tessera.llm.periodic_runs import collapse_runs, search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_brute_force(words, min_length, min_periods):
    """(start, period, length) of every run, and the words that stay."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(min_length, min_periods * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    dropped = {i for (s, n), q in found.items() for i in range(s + q, s + n)}
    return sorted((s, q, n) for (s, n), q in found.items()), " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize(("min_length", "min_periods"), [(24, 3), (1, 2), (1, 3), (10, 2)])
def test_runs_of_random_words(min_length, min_periods):
    rng = random.Random(min_length)
    for _ in range(250):
        texts = []
        for _ in range(rng.randrange(1, 4)):
            words = []
            while len(words) < rng.choice([0, 30, 120]):
                words += rng.choices("abcde"[:rng.randrange(1, 6)], k=rng.randrange(1, 20)) * rng.randrange(1, 8)
            texts.append(words)
        found = search(pa.array([" ".join(w) for w in texts]), min_length, min_periods).to_pylist()
        got = [([tuple(r.values()) for r in f["runs"]], f["collapsed"]) for f in found]
        assert got == [runs_by_brute_force(w, min_length, min_periods) for w in texts]


def test_long_runs():
    overlap_free = " ".join(str(i.bit_count() % 2) for i in range(1 << 15))  # no word or passage stands three times in a row
    texts = ["x " * 200_000, overlap_free, ("x " * 500 + "y ") * 9]
    found = search(pa.array(texts), 24, 3).to_pylist()
    assert found[0] == {"runs": [{"start": 0, "period": 1, "length": 200_000}], "collapsed": "x"}
    assert found[1] == {"runs": [], "collapsed": overlap_free}
    assert {"start": 0, "period": 501, "length": 4509} in found[2]["runs"] and len(found[2]["runs"]) == 10


def test_runs_of_odd_rows(odd_docs, no_docs):
    docs = odd_docs.withColumnRenamed("size", "runs")
    got = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in collapse_runs(docs).collect())
    want = Counter()
    for row in odd_docs.collect():
        words = WORD.findall(row.text or "")
        runs, kept = runs_by_brute_force(words, 24, 3) if len(words) < 9999 else ([(0, 1, len(words) - 1)], f"long {words[-1]}")
        want[row.doc_id, tuple(runs), kept] += 1
    assert got == want
    assert collapse_runs(no_docs).collect() == []


def trie_by_brute_force(rows, more):
    convs = {c: [] for c in more}
    for conv, turn, role, text in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns, key=lambda t: t[:2])] for c, turns in convs.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
    for node, convs_in in members.items():
        ends = ",".join(str(c) for c in sorted(convs_in) if len(convs[c]) == len(node))
        out[min(convs_in), len(node), min(members[node[:-1]]) if node else None, len(convs_in), len(children[node]), leaves[node],
            saved[node], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


TURNS = "conv_id long, turn int, role string, text string, depth string"


@pytest.mark.parametrize("shard", [150, 2000, 4 << 20])
def test_shared_beginnings(spark, monkeypatch, shard):
    monkeypatch.setattr(tries, "SHARD", shard)
    rng = random.Random(shard)  # chat turns made up for the test; a third of the conversations are the same
    rows = [(c, t, "user", "hello") for c in range(0, 90, 3) for t in range(4)]
    rows += [(c, t, rng.choice(["user", None]), rng.choice(["a", "é", "", None])) for c in range(90) if c % 3 for t in range(rng.randrange(1, 7))]
    rows += [(500, None, "user", "hello"), (500, 0, "user", "hello"), (None, 1, "user", "lost"), (501, 0, "user", "long" * 50_000)]
    rows += [(600 + i, 0, "system", f"topic {i}") for i in range(300)]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], TURNS).repartition(3)
    more = spark.createDataFrame([(700,), (0,)], "conv_id long")
    got = Counter(tuple(r) for r in tries.prefix_trie(turns, more).collect())
    assert got == trie_by_brute_force(rows, [700, 0])


def test_no_conversations(spark):
    assert tries.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_layouts_grow():
    root = tries.Node(b"")
    keys = [bytes([b, 1, 2]) for b in range(256)] + [bytes([b, 1, 3]) for b in range(0, 256, 7)] + [b"\x05", b""]
    for n, key in enumerate(keys):
        root.insert(key, n)
    found, waiting = {}, [(root, b"")]
    while waiting:
        node, above = waiting.pop()
        found |= {conv: above + node.edge for conv in node.convs}
        waiting += [(child, above + node.edge) for child in node.children if child]
    assert found == dict(enumerate(keys))
