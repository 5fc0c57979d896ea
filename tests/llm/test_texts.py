import random
import re
import textwrap
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import jobs
from tessera.llm.frames import numbered
from tessera.llm.licenses import NOTICES, closest, scan_licenses
from tessera.llm.line_dedup import drop_repeated_lines
from tessera.llm.mixing import draw_mixture, mix_sources, targets
from tessera.llm.similarity_join import link_similar
from tessera.llm.url_filter import Rule, judge_urls

SPACES = " \t\n\x0b\x0c\r"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingle_set(text, width):
    words = WORDS.findall(lower(text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups_by_brute_force(rows, width, percent):
    """(key, size of set, smallest key linked) of every row."""
    sets = [shingle_set(text, width) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, (key, _) in enumerate(rows):
        least[find(i)].append(key)
    return Counter((key, len(sets[i]), min((k for k in least[find(i)] if k is not None), default=None)) for i, (key, _) in enumerate(rows))


def links(docs, width, percent):
    return Counter(tuple(r) for r in link_similar(docs, width, percent).collect())


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_of_odd_rows(odd_docs, width, percent):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert links(odd_docs, width, percent) == groups_by_brute_force(rows, width, percent)


@pytest.mark.parametrize("percent", [90, 80, 60])
def test_similar_documents_in_families_of_near_copies(spark, percent):
    rng, rows = random.Random(percent), []
    for family in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 40, 90]))]
        for _ in range(40):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = rng.choice(["x", "y", f"z{rng.randrange(9)}"])
            rows.append((len(rows), " ".join(words[rng.randrange(2):])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert links(docs, 3, percent) == groups_by_brute_force(rows, 3, percent)


def test_nothing_in_nothing_out(no_docs):
    assert link_similar(no_docs).collect() == []
    assert drop_repeated_lines(no_docs).collect() == []
    assert mix_sources(no_docs).collect() == draw_mixture(no_docs).collect() == []
    assert scan_licenses(no_docs).collect() == []


def test_similar_documents_with_very_long_texts(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(20_000)]
    part = lambda n: [f"x{n}-{i}" for i in range(n)] + base[n:]
    rows = [(1, " ".join(base)), (2, " ".join(part(900))), (3, " ".join(part(5000))), (4, " ".join(base[:19_000]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert links(docs, 3, 90) == groups_by_brute_force(rows, 3, 90)


def lines_by_brute_force(rows, min_docs, keep_first=False):
    found = defaultdict(set)
    key = lambda line: lower(line.strip(SPACES))
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if key(line):
                found[key(line)].add(doc)
    out = Counter()
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(found[key(line)]) < min_docs]
        out[(doc, len(lines), len(lines) - len(kept), "\n".join(kept))] += 1
    return out


@pytest.mark.parametrize("min_docs", [1, 2, 3])
def test_repeated_lines(odd_docs, min_docs):
    got = Counter((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in drop_repeated_lines(odd_docs, min_docs).collect())
    assert got == lines_by_brute_force([(r.doc_id, r.text) for r in odd_docs.collect()], min_docs)


def test_first_of_repeated_lines_can_stay(spark):
    docs = spark.createDataFrame([(3, "b\na"), (1, "A \nc\n a"), (2, "a\nd")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs, 2, keep_first=True).collect()}
    assert got == {1: "A \nc", 2: "d", 3: "b"}


def test_long_lines_go_from_the_second_document_on(spark):
    passage = " ".join(f"w{i}" for i in range(51))
    docs = spark.createDataFrame([(1, f"a\n{passage}"), (2, f"{passage.upper()} \nb\na"), (3, passage[:-4]), (4, passage[:-4])],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_lines(spark, docs.withColumn("n_chars", F.lit(0)), "").collect()}
    assert got == {1: f"a\n{passage}", 2: "b\na", 3: passage[:-4], 4: passage[:-4]}


def test_one_of_each_group_of_near_copies_stays(spark):
    text = " ".join(f"w{i}" for i in range(90))
    rows = [(7, text), (7, text), (None, text + " x"), (3, text + " y"), (None, "other " * 9), (None, "other " * 9), (9, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert Counter(map(tuple, got)) == Counter([(3, text + " y"), (None, "other " * 9), (9, ""), (9, None)])


def test_targets_stop_at_twice_the_size():
    got = targets({"b": 100, None: 10, "a": 30})
    assert got[None] == 20 and got["a"] == 60 and got["b"] == pytest.approx(210 - 80)
    assert targets({}) == {} and targets({"a": 0}) == {"a": 0}


def test_mixture(spark, odd_docs):
    rows = mix_sources(odd_docs).collect()
    assert sorted(rows, key=str) == sorted(mix_sources(odd_docs.repartition(5)).collect(), key=str)
    sizes = defaultdict(int)
    for r in rows:
        assert r["size"] == len(WORDS.findall(r.text or "")) and 0 <= r.copies <= 2
        sizes[r.source] += r["size"]
    want = targets(sizes)
    assert {(r.source, r.source_size, round(r.target, 6)) for r in rows} == {(s, n, round(want[s], 6)) for s, n in sizes.items()}


def test_mixture_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * int(rng.paretovariate(1.5) * 10), rng.choice("aaaabc")) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = defaultdict(int), {}
    for r in mix_sources(docs).collect():
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.03 * t for s, t in target.items())
    assert draw_mixture(docs).columns == docs.columns


def test_urls(spark):
    urls = ["http://a.example.net/en/x", "https://EXAMPLE.net/de/", "http://example.net", "x://org/fr/?q", "x://notorg/fr/", "x://b.org/FR/",
            "http://example.com/de/1#f", "nothing", "", None, "a://b://net/", "http://net/", "http://h.net?x=://org/fr/", "x:///fr/"]
    rules = [*jobs.RULES]
    got = {r.url: tuple(r)[2:] for r in judge_urls(spark.createDataFrame([(u, "kept") for u in urls], "url string, other string"), rules).collect()}

    def want(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (lower(found[1]), found[2]) if found else ("", "")
        fit = [r for r in rules if host and ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        best = max(fit, key=lambda r: len(r.host + r.path), default=None)
        return (host, path, best and best.host + best.path, best.verdict if best else "allow")

    assert got == {u: want(u) for u in urls}
    assert judge_urls(spark.createDataFrame([], "url string"), rules).collect() == []
    assert {r.verdict for r in judge_urls(spark.createDataFrame([("http://a/b",)], "url string"), [], "block").collect()} == {"block"}


def test_many_rules_are_found_by_their_digests(spark):
    rules = [Rule(f"h{i}.org", "/" * (i % 3), "block") for i in range(5000)]
    urls = spark.createDataFrame([(f"http://www.h{i}.org//",) for i in range(0, 6000, 7)], "url string")
    for r in judge_urls(urls, rules).collect():
        assert r.verdict == ("block" if int(re.search(r"h(\d+)", r.url)[1]) < 5000 else "allow")


def test_license_notices(spark, odd_docs):
    assert scan_licenses(odd_docs).collect() == []
    rows = [(i, f"some text\n{text}", name) for i, (name, text) in enumerate((n, t) for n, texts in NOTICES.items() for t in texts)]
    rows += [(100, "This is released under the MIT license , see below", "MIT"), (101, "word " * 3000 + NOTICES["GPL-3.0"][0], "GPL-3.0"),
             (102, "We discuss licenses and copyright here", None), (103, "Licensed under the Apache License, Version 1.1.", None)]
    got = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, want string")).collect()}
    assert got == {i: want for i, _, want in rows if want}


def wrapped(text, mark, width=50):
    return "\n".join(f"{mark} {line}" for line in textwrap.wrap(text, width))


@pytest.mark.parametrize("mark", ["", "#", " *", "//", "--", "REM"])
def test_license_notices_over_several_lines(spark, mark):
    """Every wording as a comment of a source file made up for the test."""
    rows = [(i, f"{mark} tool.x\n{mark}\n{wrapped(text, mark)}\n{mark}\nx = 1", name)
            for i, (name, text) in enumerate((n, t) for n, texts in NOTICES.items() for t in texts)]
    got = [(r.doc_id, r.line, r.license) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, want string")).collect()]
    assert sorted(got) == [(i, 2, name) for i, _, name in rows]


def test_all_license_notices_of_a_line(spark):
    """Lines with several notices, made up for the test."""
    apache, mit, gpl = NOTICES["Apache-2.0"][0], NOTICES["MIT"][0], NOTICES["GPL-3.0"][0]
    rows = [(1, f"{mit} {apache}"), (2, "word " * 900 + mit + " word" * 900 + f" {gpl} " + "word " * 900 + mit),
            (3, "Licensed under either of Apache License, Version 2.0 or MIT license at your option."),
            (4, "Dual licensed under the MIT License and the Apache License, Version 2.0."),
            (5, "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.")]
    found = defaultdict(list)
    for r in sorted(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=lambda r: (r.doc_id, r.at)):
        found[r.doc_id].append(r.license)
        assert r.line == 0 and dict(rows)[r.doc_id][r.at:].startswith(r.notice)
    assert found == {1: ["MIT", "Apache-2.0"], 2: ["MIT", "GPL-3.0", "MIT"], 3: ["Apache-2.0", "MIT"], 4: ["MIT", "Apache-2.0"]}


def test_mentions_are_no_license_notices(spark):
    """Sentences made up for the test."""
    texts = ["This software is not licensed under the MIT License", "We compared the GPL and the MIT License", "License the MIT under Licensed",
             "It isn't released under the MIT License.", "It was licensed not under the MIT License."]
    tags = {"# SPDX-License-Identifier: MIT\nx = 1": ["MIT"], "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT": ["GPL-2.0-only", "MIT"],
            "This is not hard. Licensed under the MIT License.": ["MIT"]}
    rows = spark.createDataFrame([(t, "x") for t in [*texts, *tags]], "line string, license string")
    found = defaultdict(list)
    for r in scan_licenses(rows, text="line", key="line").collect():
        found[r.doc_id].append(r.license)
    assert found == tags


def test_own_wordings(spark):
    rows = spark.createDataFrame([(1, "Copy this as you like, said Ann."), (2, "As you like, copy this"), (3, None)], "doc_id long, text string")
    assert [(r.doc_id, r.license, r.notice) for r in scan_licenses(rows, {"Own": ["Copy this as you like"]}).collect()] == [(1, "Own", "Copy this as you like,")]


def passages_by_brute_force(wording, words, most):
    """The fewest changes between a wording and any passage, by their longest common subsequence."""
    def common(a, b):
        if not a or not b:
            return 0
        return 1 + common(a[1:], b[1:]) if a[0] == b[0] else max(common(a[1:], b), common(a, b[1:]))

    costs = [len(wording) + j - i - 2 * common(wording, words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)]
    return min((c for c in costs if c <= most), default=None)


def test_closest_passages():
    rng = random.Random(1)
    for _ in range(300):
        wording, words = rng.choices("abcde", k=rng.randint(2, 6)), rng.choices("abcdef", k=rng.randint(1, 9))
        most = rng.randint(0, len(wording) - 1)
        found = [p for cue in range(len(words)) if (p := closest(wording, words, cue, most))]
        assert min((len(m) + len(a) for *_, m, a in found), default=None) == passages_by_brute_force(wording, words, most)
        for first, end, missing, added in found:
            assert Counter(words[first:end]) + Counter(missing) == Counter(wording) + Counter(added)


def test_jobs_over_tables(spark, folders):
    import hashlib

    for folder in folders:
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        assert Counter(tuple(r) for r in jobs.similar_documents(spark, folder).collect()) == groups_by_brute_force(rows, 3, 90)
        lines = Counter()
        for (doc, n, dropped, text), times in lines_by_brute_force(rows, 10).items():
            lines[(doc, n, dropped, hashlib.sha256(text.encode()).hexdigest())] += times
        assert Counter(tuple(r) for r in jobs.lines_deduplicated(spark, folder).collect()) == lines


def test_numbers_of_rows_stay(spark, odd_docs, tmp_path):
    odd_docs.repartition(5).write.parquet(str(tmp_path / "docs"))
    for docs in (numbered(spark.read.parquet(str(tmp_path / "docs"))), numbered(odd_docs)):
        first, second = ({r["__row"]: r["text"] for r in docs.select(*c).collect()} for c in (["__row", "text"], ["text", "doc_id", "__row"]))
        assert first == second and len(first) == odd_docs.count()
