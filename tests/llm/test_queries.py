"""The ready-made jobs over whole small tables with odd rows, against plain Python."""

from __future__ import annotations

import base64
import re
from collections import Counter, defaultdict
from hashlib import sha1, sha256

import numpy as np
import pytest

import corpus_pipeline
from barlake.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Credentials are made up for the test.
PIECES = [
    "password: 'hunter22'", "API-KEY=abcdefg token =abc", "AKIA" + "Q" * 16, "AKIA1", "0123456789abcdef" * 2, "ÄB é",
    "secret=0123456789abcdef01234567", "\n", "\t\r\n", "#a $b", "x y", "Passwd\"=\"a/b+c=\"",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with copies, near copies, odd and long texts; pages with equal payloads; labels."""
    random = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "one", "ONE", "a b c d", "A b\tC D", "\n\n".join(["same line here"] * 9)]
    for i in range(40):
        words = random.choice(vocabulary, 80).tolist()
        texts.append(" ".join(words))
        for _ in range(i % 4):
            # A near copy, which may or may not be similar enough, and chains of them.
            words[int(random.integers(80))] = f"new{len(texts)}"
            texts.append(" ".join(words))
    texts += [" ".join(random.choice([*PIECES, *vocabulary[:9]], 60)) for _ in range(40)]
    texts += [texts[-1], texts[20], "word " * 60_000, "ab" * 100_000]
    rows = [
        (3 * i, t, ["en", None, "de"][i % 3], [None, "b", "B", "é", "a", "a", "a"][i % 7], None if t is None else len(t), "x", i)
        for i, t in enumerate(texts)
    ]
    path = str(tmp_path_factory.mktemp("tables"))
    # The last two columns clash with names that the jobs use.
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, rank int"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(r[0] % 2), int(r[0] % 5 == 0)) for r in rows[::2]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(i, None, [None, "", "<p>", "é" * 9, "é" * 9, f"<p>{i}"][i % 6], "x") for i in range(60)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string, sha1 string").write.parquet(f"{path}/pages.parquet")
    return path, {r[0]: r for r in rows}, {p[0]: p[2] for p in pages}


def test_archived_pages(spark, folder):
    path, _, pages = folder
    first, expected = {}, set()
    for page_id in sorted(pages):
        payload = (pages[page_id] or "").encode()
        earlier = first.setdefault(payload, page_id)
        revisit = earlier != page_id
        digest = base64.b32encode(sha1(payload).digest()).decode()
        expected.add((page_id, len(payload), digest, "revisit" if revisit else "response", earlier if revisit else None))
    assert {tuple(r) for r in queries.archive_pages(spark, path).collect()} == expected


def test_repetition_base_rules(spark, folder):
    path, docs, _ = folder
    found = {r.doc_id: r for r in queries.check_repetition(spark, path).collect()}
    assert found.keys() == docs.keys()
    for doc_id, row in docs.items():
        text = row[1] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed
        )
        assert not (failed and r.kept)


def test_near_duplicate_components(spark, folder):
    path, docs, _ = folder
    sets = {}
    for doc_id, row in docs.items():
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in row[1] or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    component = {d: d for d in docs}
    links = [(a, b) for a in docs for b in docs if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in docs:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.group_near_duplicates(spark, path).collect()}
    assert found == {d: (len(sets[d]), component[d], component[d] == d) for d in docs}


def test_mixed_sources(spark, folder):
    path, docs, _ = folder
    size = {d: len(WORD.findall(r[1] or "")) for d, r in docs.items()}
    total = defaultdict(int)
    for d, r in docs.items():
        total[r[3]] += size[d]
    sources = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    target, open_sources, left = {}, set(sources), float(sum(total.values()))
    while True:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * total[s]}
        if not full:
            break
        target |= {s: 3.0 * total[s] for s in full}
        left -= sum(3 * total[s] for s in full)
        open_sources -= full
    target |= share
    taken = defaultdict(int)
    for r in queries.mix_sources(spark, path).collect():
        source = docs[r.doc_id][3]
        assert r["size"] == size[r.doc_id] and r.source_size == total[source] and 0 <= r.taken <= 3 * r["size"]
        assert r.target == pytest.approx(target[source])
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sources)


def test_pattern_secrets(spark, folder):
    path, docs, _ = folder
    assign = r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+))"""
    found = {r.doc_id: r for r in queries.scan_secrets(spark, path).collect()}
    for doc_id, row in docs.items():
        text, spans = row[1] or "", []
        spans += [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        r = found[doc_id]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == i for _, k, _ in spans) for i in range(3))
        assert r.base_sha256 == sha256(listed.encode()).hexdigest() and set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_corpus_from_start_to_end(spark, folder, tmp_path):
    path, docs, _ = folder
    packed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= docs.keys()
    for table in ("documents", "labels"):
        spark.read.parquet(f"{path}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
