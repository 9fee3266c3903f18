"""The training-data operators on small hand-made tables, odd rows included."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barlake.llm import (
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repetition,
    secrets,
    token_lengths,
    tokens,
    toxicity,
    warc,
)
from barlake.llm.label_model import LabelModel
from barlake.llm.tokens import read_definition, text_encoder

# ``score`` and ``size`` clash with columns that operators add.
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size string"
PROSE = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def definition():
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def docs_of(spark, texts, sources=None):
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, None, s, None, "x", None) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, DOCS)


def test_word_by_word_encoding_equals_the_tokenizer(definition):
    texts = ["", "  It's a b\t", "x́ ́y a b\x1cc <|endoftext|>x 12345 ...a,b\x85", "\x01 a\x01b", "İ Σ ﬁ"]
    encoder = text_encoder(definition)
    ids, bounds = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids[bounds[i] : bounds[i + 1]].tolist() == expected
    assert encoder.lengths(pa.array(texts)).tolist() == np.diff(bounds).tolist()


def test_encoder_forgets_rare_words_first(definition, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 40)
    encoder, encoded = tokens.TextEncoder(definition), []
    encode = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: encoded.extend(words) or encode(words))
    for i in range(20):
        text = " ".join(["often", "again", *(f"rare{i}x{j}" for j in range(15))])
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 40 + 17
    assert (encoded.count("often"), encoded.count("again")) == (1, 1)


def test_token_length_report_answers_limits(spark, definition):
    docs = docs_of(spark, [None, "", "a", "a b", "a b", " ".join("a" * 9000)])
    rows = token_lengths.token_length_report(docs, definition).orderBy("context_limit").collect()
    found = [(r.context_limit, r.documents, r.longer_documents, r.truncated_tokens) for r in rows]
    assert found == [(0, 2, 4, 0), (1, 1, 3, 4), (2, 2, 1, 7), (9000, 1, 0, 9005)]
    assert token_lengths.token_length_report(docs.limit(0), definition).count() == 0


@pytest.mark.parametrize("counts", [{}, {1: 1}, {11: 3}, {11: 500, 3: 1}, {16: 2, 5: 7, 9: 4}, {1: 100}])
def test_window_plan_places_every_token_once(counts):
    plan = packing.WindowPlan(dict(counts), 16)
    windows, pieces = {}, {}
    for p in plan.placements:
        for i in range(p.high - p.low):
            windows.setdefault(p.sequence + i, []).append((p.offset, p.length))
            pieces.setdefault((p.size, p.low + i), []).append((p.start, p.length))
    assert len(pieces) == sum(counts.values()) and sorted(windows) == list(range(plan.sequences))
    for parts, sizes in ((windows, None), (pieces, True)):
        for key, found in parts.items():
            end = 0
            for start, length in sorted(found):
                assert start == end
                end += length
            assert end == key[0] if sizes else end == 16 or end & (end - 1) == 0


def test_packing_round_trip(spark, definition):
    texts = [None, "", PROSE, PROSE, " ".join(["a"] * 5000)]
    rows = packing.pack_documents(docs_of(spark, texts), definition).collect()
    tokenizer = text_encoder(definition).tokenizer
    for i, text in enumerate(texts):
        ids = [t for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i for t in r.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.setdefault(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] += r.length
    assert all(n <= packing.WINDOW and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack_documents(docs_of(spark, texts).limit(0), definition).count() == 0


def test_archives_read_back(spark, tmp_path):
    pages = [(3, "u", "same"), (1, None, "same"), (2, "a b\r\nc", None), (4, "u", ""), (None, None, "same"), (5, "u", "é" * 40_000)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    rows = {r.page_id: r for r in warc.archive_pages(spark, table, str(tmp_path / "w")).collect()}
    assert len(rows) == 6 and {k: r.refers_to for k, r in rows.items() if r.refers_to} == {3: 1, 4: 2}
    assert rows[5].payload.decode() == "é" * 40_000 and rows[3].payload is None and rows[3].payload_bytes == 4
    assert rows[2].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert warc.archive_pages(spark, table.limit(0), str(tmp_path / "e")).count() == 0


def test_repetition_rules(spark):
    line = " ".join(f"w{i}" for i in range(30))
    texts = [None, "", PROSE, f"{line}\n{line}\n{PROSE}", "a b c d " * 20, "#x a\n#x a\n \n "]
    rows = {r.doc_id: r for r in repetition.repetition_rules(docs_of(spark, texts)).collect()}
    assert [rows[i].kept for i in range(6)] == [False, False, True, False, False, False]
    assert (rows[3].n_dup_lines, rows[3].n_repeat_words, rows[3].base_failed) == (1, 60, False)
    assert (rows[5].n_words, rows[5].word_chars, rows[5].n_symbols, rows[5].n_dup_lines) == (4, 6, 2, 1)


def test_quality_model_separates_junk(spark):
    good = [f"{PROSE} tail{i}." for i in range(60)]
    junk = [f"JUNK!! {'buy### ' * 40}{i}" for i in range(60)]
    docs = docs_of(spark, [*good, *junk, None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id bigint, quality int")
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels)).orderBy("doc_id").collect()
    assert all((r.score > 0.5) == (r.doc_id < 60) for r in scored[:120])
    assert scored[120].score == scored[121].score and 0 <= scored[120].score <= 1
    unlabelled = quality.score_quality(docs, quality.fit_quality_model(docs, labels.limit(0)))
    assert unlabelled.where("score = 0.5").count() == 122


def test_near_duplicates_link_chains_and_copies(spark):
    words = [f"w{i}" for i in range(200)]

    def edited(*at):
        return " ".join("changed" + w if i in at else w for i, w in enumerate(words))

    texts = [edited(), edited(50), edited(50, 150), edited().upper(), "a b", "A\tb", None, "", " ", PROSE]
    found = near_duplicates.near_duplicates(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [0, 0, 0, 0, 4, 4, 6, 7, 8, 9]
    assert [r.n_shingles for r in found[4:9]] == [1, 1, 0, 0, 0]
    assert near_duplicates.near_duplicates(docs_of(spark, texts).limit(0)).count() == 0


def test_near_duplicates_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 150)
    texts = [" ".join(f"w{i}" for i in range(100 + extra)) for extra in range(12)]
    found = near_duplicates.near_duplicates(docs_of(spark, texts)).collect()
    assert {r.component_id for r in found} == {min(r.doc_id for r in found)}


def test_large_groups_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    draw = np.random.default_rng(5)
    base = [f"w{i}" for i in range(80)]
    texts = []
    # Near copies of one text, with up to four changed words and endings of several lengths.
    for i in range(90):
        words = base + [f"end{i % 7}x{j}" for j in range(i % 23)]
        for at in draw.integers(0, 80, i % 5):
            words[at] = f"new{draw.integers(0, 3)}"
        texts.append(" ".join(words))
    docs = docs_of(spark, [*texts, PROSE, None, ""])
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == dict(enumerate([*label, 90, 91, 92]))
    assert 2 < len(set(label)) < 60


def test_corpus_drops_copies_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(54)]
    # One changed word leaves 45 of 55 shingles common, in a text of 44 words 35 of 45.
    texts = [" ".join(words), " ".join([*words[:25], "x", *words[26:]])]
    texts += [" ".join(words[::-1][:44]), " ".join([*words[::-1][:20], "x", *words[::-1][21:44]])]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs_of(spark, texts), "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 2, 3]


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 95])
def test_bands_miss_few_links_at_any_similarity(percent):
    bands, rows = near_duplicates.band_shape(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 3e-6


def test_toxicity_finds_unseen_insulting_texts(spark):
    # The insult is made up for the test.
    texts = [f"{PROSE} {'blorgface' if i % 3 == 0 else 'fine'} end{i}" for i in range(120)] + [None, ""]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels)).orderBy("doc_id").collect()
    assert all((r.score >= toxicity.THRESHOLD) == (r.doc_id % 3 == 0) for r in scored[:120])
    assert scored[120].score == scored[121].score


def test_posterior_labels_are_calibrated_on_known_texts():
    # Half of the known texts with only the first vote are of class 1; all with both votes are.
    votes = np.array([[1, 0], [1, 0], [1, 1], [0, 0]] * 50, float)
    known = np.array([1, 0, 1, 0] * 50)
    known[100:] = -1
    labels = LabelModel(votes, known).labels
    assert (labels[:100] == known[:100]).all()
    assert np.abs(labels[100::4] - 0.5).max() < 0.1
    assert labels[102::4].min() > 0.9 and labels[103::4].max() < 0.1


def test_neighbours_with_ties_copies_and_unusable_vectors(spark):
    rows = [[1.0, 0.0], [1.0, 0.0], [2.0, 0.0], [0.0, 1.0], [0.0, 0.0], None, [float("nan"), 1.0], [1.0, None], [1.0, 0.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 2.0), (1, 1.0), (8, 1.0)]
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_neighbours_reach_the_wanted_recall(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, 1500, 20):
        products = vectors @ vectors[q]
        products[q] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-products)[:10].tolist()))
    assert hits >= 0.9 * 750


def test_outliers_in_small_leaves_get_all_their_neighbours():
    random = np.random.default_rng(8)
    centres = np.eye(8) * 10
    vectors = np.concatenate([centres[i] + random.normal(size=(n, 8)) * 0.01 for i, n in enumerate([200, 200, 200, 3])])
    tree = neighbours.VectorTree(vectors, 10)
    sizes = dict(enumerate(np.bincount(tree.leaf_of(vectors), minlength=len(tree.leaves)).tolist()))
    assert sum(sizes[leaf] for leaf in tree.visiting_order(vectors[-1], tree.visits)) == 3
    assert sum(sizes[leaf] for leaf in tree.visiting_order(vectors[-1], tree.visits, sizes, 11)) >= 11


def test_mix_meets_targets_and_caps(spark):
    texts = ["a " * 10] * 10 + ["b " * 10] * 40 + ["c"] * 5 + [None, ""]
    sources = ["s1"] * 10 + ["s2"] * 40 + ["s3"] * 5 + [None, "s3"]
    rows = mixing.mix_report(docs_of(spark, texts, sources)).collect()
    # 505 words by weights 5, 2, 1: s1 stops at 3 x 100, s3 at 3 x 5, and s2 gets the rest.
    taken = {t: sum(r.taken for r in rows if r.target == t) for t in {r.target for r in rows}}
    assert taken == {300.0: 300, 190.0: 190, 15.0: 15, 0.0: 0}
    assert mixing.mix_report(docs_of(spark, []).limit(0)).count() == 0


# The credentials below are made up for the tests.
def test_secrets_by_pattern_and_structure():
    import base64
    import json

    header = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    octets = bytes([0x30, 39, 2, 1, 1, 4, 32]) + bytes(range(32)) + bytes([5, 0])
    key = base64.b64encode(octets).decode()
    kinds = [k for k, _, _ in secrets.secret_spans(f"{header}.e30.x {key} {key[:-8]}AAAAAAAA")]
    assert kinds == ["signed", "key"]
    assert secrets.secret_spans("ö API_KEY: 'abcdef' token=abc") == [("assign", 2, 18)]
    assert secrets.redacted(f"x password={'ab' * 12} y") == "x [secret] y"


def test_wrapped_and_escaped_private_keys():
    import base64
    import json

    octets = bytes(range(256)) * 2
    inner = bytes([2, 1, 0, 0x30, 2, 5, 0, 4, 0x82, 2, 0]) + octets
    der = b"\x30\x82" + len(inner).to_bytes(2, "big") + inner
    fields = [b"none", b"none", b""], [octets[:51], octets[:139]]
    packed = [b"".join(len(f).to_bytes(4, "big") + f for f in part) for part in fields]
    for data in (der, b"openssh-key-v1\0" + packed[0] + bytes([0, 0, 0, 1]) + packed[1]):
        plain = base64.b64encode(data).decode()
        lines = [plain[i : i + 64] for i in range(0, len(plain), 64)]
        wrapped = "\n".join(lines)
        framed = f"-----BEGIN PRIVATE KEY-----\n{wrapped}\n-----END PRIVATE KEY-----"
        for key in (wrapped, wrapped.replace("\n", "\r\n  "), framed):
            assert secrets.redacted(f"a key\n{key}\nthen words") == "a key\n[secret]\nthen words"
            quoted = json.dumps({"k": f"\n{key}\n", "n": 1})
            for text in (quoted, quoted.replace("/", "\\/"), json.dumps(quoted)):
                assert not any(line.rstrip("=") in secrets.redacted(text) for line in lines)
                assert [k for k, _, _ in secrets.secret_spans(text)] == ["key"]
        source = "x = (" + "\n  ".join(f'"{line}\\n"' for line in lines) + ")"
        assert secrets.redacted(source) == 'x = ("[secret]\\n")'
        assert secrets.secret_spans("\n".join(lines[:-1])) == []


def test_signed_token_after_a_word_like_its_start():
    import base64

    header = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=")
    assert secrets.redacted(f"key-{header}.e30.x they") == "key-[secret] they"


def test_redaction_keeps_rows_and_columns(spark):
    docs = docs_of(spark, ["token=abcdefgh", None, "plain"])
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == ["[secret]", None, "plain"]
