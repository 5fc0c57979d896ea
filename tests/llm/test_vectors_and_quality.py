from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import jobs, quality
from tessera.llm.embedding_dedup import link_vectors
from tessera.llm.vector_search import leaves, search

SCHEMA = "vec_id long, embedding array<float>, id string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, copies, ties, and vectors that can't be used; made up for the tests."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    points = [centres[i % 12] + rng.normal(size=16) * (0.05 + 0.4 * (i % 3)) for i in range(600)]
    rows = [(i, [float(np.float32(x)) for x in p / np.linalg.norm(p)], "extra") for i, p in enumerate(points)]
    rows += [(i + 600, rows[i][1], None) for i in range(0, 100, 7)] + [rows[5], (None, rows[6][1], "no key")]
    rows += [(1000, None, ""), (1020, [], ""), (1040, [0.0] * 16, ""), (1060, [None] + [0.5] * 15, ""), (1080, [float("nan")] * 16, ""),
             (1100, [float("inf")] * 16, ""), (1120, [1e-30] * 16, "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def usable(rows):
    return [(r.vec_id, np.array(r.embedding, float)) for r in rows
            if r.vec_id is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]


def best_by_brute_force(rows, every, k):
    rows = [(i, np.floor(64 * v)) for i, v in usable(rows)]
    out = set()
    for q in {i for i, _ in rows if i % every == 0}:
        asked = next(v for i, v in rows if i == q)
        found = sorted((-int(asked @ v), i) for i, v in rows if i != q)[:k]
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("shard", [64, 8192])
def test_best_inner_products(vectors, monkeypatch, shard):
    monkeypatch.setattr("tessera.llm.vector_search.SHARD", shard)
    monkeypatch.setattr("tessera.llm.vector_search.BLOCK", 16)
    got = {tuple(r) for r in search(vectors, F.col("vec_id") % 20 == 0, k=5).collect()}
    assert got == best_by_brute_force(vectors.collect(), 20, 5)


def test_large_components_and_repeated_queries(spark):
    """Vectors made up for the test, whose scores need more than 53 bits, and queries that occur twice."""
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-9, 10, 8) * 1e6 + rng.integers(0, 5, 8)).tolist()) for i in range(300)]
    rows += rows[::20] + [(1000, [1e300] * 8)]
    most = 2 ** 63 - 1024
    points = [(i, [min(int(64 * x), most) for x in v]) for i, v in rows]
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in search(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=7).collect())
    want = []
    for q, asked in points[:300:20] + points[-1:]:
        scores = [(sum(a * b for a, b in zip(asked, v, strict=True)), i) for i, v in points if i != q]
        top = sorted((-max(min(s, most), -most), i) for s, i in scores)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(top, 1)]
    assert got == sorted(want)


def test_leaves_hold_every_row_once():
    points = np.random.default_rng(0).integers(0, 3, (1000, 2)).astype(float)
    rows = leaves(points, 16)
    assert sorted(np.concatenate(rows)) == list(range(1000)) and max(map(len, rows)) <= 16


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert search(none, F.lit(True)).collect() == link_vectors(none).collect() == []


def test_similar_vectors(vectors):
    rows = vectors.collect()
    fine = [(i, v / np.abs(v).max()) for i, v in usable(rows) if np.abs(v).max() > 0]
    units = np.array([v / np.linalg.norm(v) for _, v in fine])
    ids = np.array([i for i, _ in fine])
    near = (units @ units.T >= 0.9) & (ids[:, None] != ids)
    want = dict(Counter())
    for i, n in zip(ids, near.sum(axis=1), strict=True):
        want[int(i)] = want.get(int(i), 0) + int(n)
    got = defaultdict(int, {r.vec_id: r.n_links for r in link_vectors(vectors).collect()})
    assert sum(got.values()) >= 0.9 * sum(want.values()) and all(got[i] <= n for i, n in want.items())
    assert all(r.kept == (r.vec_id == r.component_id) for r in link_vectors(vectors).collect())
    assert {i: got[i] for i in (1000, 1020, 1040, 1060, 1080, 1100)} == dict.fromkeys((1000, 1020, 1040, 1060, 1080, 1100), 0)
    assert len(link_vectors(vectors).collect()) == len(rows)


def test_similar_vectors_without_clusters(spark):
    """Wide random vectors, made up for the test, each with a partner that is a copy or barely near enough."""
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    first = unit(rng.normal(size=(1500, 64)))
    aside = rng.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    cosine = np.where(np.arange(len(first)) % 2, 1, 0.901)[:, None]
    points = np.concatenate([first, cosine * first + np.sqrt(1 - cosine ** 2) * aside])
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.component_id for r in link_vectors(rows).collect()}
    links = {r.vec_id: r.n_links for r in link_vectors(rows, probes=2).collect()}
    assert all(links[i] == links[i + len(first)] <= 1 for i in range(len(first)))
    for kind in (0, 1):
        assert np.mean([found[i + len(first)] == i for i in range(kind, len(first), 2)]) >= 0.95


def test_gradients_agree_with_differences():
    rng = np.random.default_rng(1)
    texts = [bytes(rng.integers(32, 120, n, np.uint8)) for n in (0, 3, 200, 900)]
    label, weight = np.array([0, 1, 1, 0.0]), np.ones(4)
    net = quality.train([], [], filters=3)
    for p in net.parameters():
        p += rng.normal(size=p.shape).astype(np.float32) * 0.1
    loss = lambda: (np.logaddexp(0, quality.forward(net, texts)["odds"]) - label * quality.forward(net, texts)["odds"]).mean()
    for p, g in zip(net.parameters(), quality.gradients(net, texts, label, weight), strict=True):
        at, step = tuple(rng.integers(0, n) for n in p.shape), 1e-2
        p[at] += step
        high = loss()
        p[at] -= 2 * step
        low = loss()
        p[at] += step
        assert g[at] == pytest.approx((high - low) / (2 * step), abs=2e-3)


def test_scores_do_not_depend_on_other_rows(odd_docs, spark, no_docs):
    net = quality.train([b"good text here", b"BAD!! TEXT!!"] * 20, [1, 0] * 20)
    scored = quality.score(odd_docs, net).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    one = quality.score(odd_docs.where("doc_id = 7").limit(1), net).first()
    assert {round(r.score, 5) for r in scored if r.doc_id == 7} == {round(one.score, 5)}
    assert quality.score(no_docs, net).collect() == []


def test_held_out_accuracy(spark, folders):
    folder = folders[0].replace("sf0.001", "sf0.01")
    scores = {r.doc_id: r for r in jobs.quality_scores(spark, folder).collect() if r.held_out}
    labels = [(r.quality, scores[r.doc_id]) for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if r.doc_id in scores]
    right = np.mean([label == s.predicted for label, s in labels])
    assert len(labels) > 30 and right >= 0.95
