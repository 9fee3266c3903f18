"""Merkle manifests against a tree folded in plain Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from barlake.llm import merkle, queries

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text):
    return sha256(text.encode()).hexdigest()


def row_digest(row):
    values = [None if row[c] is None else str(row[c]) for c in COLUMNS]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def fold(nodes):
    """Root of a tree, and for each leaf what lies left and right of its path, level by level."""
    beside, level = [[] for _ in nodes], list(nodes)
    at = list(range(len(nodes)))
    while len(level) > 1:
        for leaf, place in enumerate(at):
            run = level[place // 16 * 16 :][:16]
            beside[leaf].append(("".join(run[: place % 16]), "".join(run[place % 16 + 1 :])))
            at[leaf] = place // 16
        level = [digest("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
    return level[0], beside


def expected_manifest(rows):
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r["source"] == s), key=lambda r: r["doc_id"]) for s in sources}
    folded = {s: fold([row_digest(r) for r in trees[s]]) for s in sources}
    root, upper = fold([folded[s][0] for s in sources])
    found = {}
    for s, above in zip(sources, upper, strict=True):
        for row, beside in zip(trees[s], folded[s][1], strict=True):
            path = beside + above
            changed = row
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 and row["text"] is not None:
                changed = row | {"text": "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])}
            top = row_digest(changed)
            for left, right in path:
                top = digest(left + top + right)
            proof = digest("".join(left + right for left, right in path))
            found[row["doc_id"]] = (row_digest(row), folded[s][0], root, proof, top, top == root)
    return found


def test_manifest_equals_a_tree_folded_at_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merkle, "LEAVES_PER_TASK", 100)
    sizes = {None: 1, "": 2, "a": 300, "B": 17, "é": 16, "z": 1, **{f"s{i}": 1 for i in range(20)}}
    sources = [s for s, n in sizes.items() for _ in range(n)]
    texts = ["Ein Text", None, "", "lower", "É ß\tX\n" * 50]
    rows = [
        {"doc_id": 7 * i - 50, "text": texts[i % 5], "lang": [None, "de"][i % 2], "source": s, "n_chars": i % 3 or None, "root": "x"}
        for i, s in enumerate(sources)
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, root string"
    table = spark.createDataFrame(rows, schema)
    table.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.check_manifest(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected_manifest(rows)


@pytest.mark.parametrize("levels", [1, 2])
def test_trees_of_several_blocks_equal_those_of_one(spark, levels):
    rows = [(f"s{min(i, 30)}", i, digest(str(i)), digest("new") if i % 9 == 0 else None) for i in range(330)]
    leaves = spark.createDataFrame(rows, "source string, doc_id bigint, digest string, changed string").repartition(3)
    whole = merkle.build_manifest(leaves).collect()
    assert sorted(merkle.build_manifest(leaves, levels).collect()) == sorted(whole)


def test_manifest_of_one_repeated_and_no_rows(spark):
    one = spark.createDataFrame([(None, None, "a" * 64, None)], "source string, doc_id bigint, digest string, changed string")
    [row] = merkle.build_manifest(one).collect()
    assert row.root == row.subroot == row.leaf == row.folded_root == "a" * 64 and row.proof_sha256 == digest("")
    assert merkle.build_manifest(one.limit(0)).count() == 0
    twice = merkle.build_manifest(one.union(one)).collect()
    assert [r.root for r in twice] == [digest("a" * 128)] * 2


def test_versions_copy_only_the_path(spark):
    rows = [("s", i, digest(str(i)), digest("new") if i == 40 else None) for i in range(100)]
    table = spark.createDataFrame(rows, "source string, doc_id bigint, digest string, changed string")
    found = {r.doc_id: r for r in merkle.build_manifest(table).collect()}
    assert [i for i, r in found.items() if not r.verified] == [40] and found[0].copied is None
    changed = [digest("new") if i == 40 else digest(str(i)) for i in range(100)]
    assert len(found[40].copied) == 2 and found[40].copied[-1] == found[40].folded_root == fold(changed)[0]
