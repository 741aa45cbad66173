"""Exact products, Merkle proofs and fill-in-the-middle texts against plain Python; all texts and vectors are made up."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reportloom.llm import frames, merkle, pivot_table


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def vectors_of(spark, rows, scale=256):
    return pivot_table.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string"), "vec_id", "embedding", scale)


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_largest_products_match_all_pairs(spark, monkeypatch, spread):
    """Tight clusters, where bounds leave most vectors out, and loose ones, where they leave out few."""
    monkeypatch.setattr(pivot_table, "BLOCK", 64)
    monkeypatch.setattr(pivot_table, "FIRST", 7)
    monkeypatch.setattr(pivot_table, "QUERY_BYTES", 700)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 6)) * 3
    rows = [(i - 40, [float(x) for x in centres[i % 9] + rng.normal(size=6) * spread], "") for i in range(900)]
    rows += [(i, rows[4][1], "copy") for i in range(1000, 1400)] + [(2000, [0.0] * 6, None)]
    unusable = [(3000, None, ""), (3050, [float("nan")] * 6, ""), (3100, [None] * 6, ""), (3150, [1.0], ""), (3200, [float("inf")] * 6, ""), (None, [1.0] * 6, "")]
    vectors = vectors_of(spark, rows + unusable)
    got = {}
    for r in sorted(pivot_table.search(vectors, vectors.filter("id % 50 = 0"), 5).collect(), key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v, _ in rows}
    assert set(got) == {i for i in whole if i % 50 == 0}
    for query, found in got.items():
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)
        assert found == [(i, -score) for score, i in scores[:5]]


def test_blocks_that_cannot_win_are_left_out():
    rng = np.random.default_rng(1)
    pivots = np.array([[0.0, 0.0], [1000.0, 0.0], [0.0, 1000.0]])
    near, far = rng.integers(990, 1010, (50, 2)).astype(float), rng.integers(-10, 10, (50, 2)).astype(float)
    state = pivot_table.Search(np.array([1]), np.array([[1000.0, 1000.0]]), pivots, 3)
    state.see(np.arange(100, 150), near, pivot_table._distances(near, pivots))
    state._see = None  # would fail if the block were looked at
    state.see(np.arange(200, 250), far, pivot_table._distances(far, pivots))
    assert state.counts.tolist() == [3]


def test_products_beyond_double_precision(spark):
    rows = [(0, [3e9, 1.0], ""), (1, [3e9, 1.0], ""), (2, [3e9, 2.0], ""), (3, [1e300, 0.0], ""), (4, [-1e300, 0.0], "")]
    vectors = vectors_of(spark, rows, 1)
    got = [(r["vec_id"], r["score"]) for r in sorted(pivot_table.search(vectors, vectors.filter("id = 0"), 4).collect(), key=lambda r: r["rank"])]
    assert got == [(3, 2**63 - 1), (2, 9 * 10**18 + 2), (1, 9 * 10**18 + 1), (4, -(2**63))]


def test_no_vectors_or_queries(spark):
    some = vectors_of(spark, [(1, [1.0], "")])
    assert pivot_table.search(some.filter("false"), some.filter("false")).count() == 0
    assert pivot_table.search(some, some.filter("false")).count() == 0
    assert pivot_table.search(some, some).count() == 0


def tree_of(leaves, fanout):
    """Root, and for each leaf the digests beside its path from the bottom up."""
    beside, path, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, at in enumerate(path):
            run = range(at - at % fanout, min(at - at % fanout + fanout, len(nodes)))
            beside[leaf] += [nodes[i] for i in run if i != at]
            path[leaf] = at // fanout
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], beside


@pytest.mark.parametrize(("fanout", "block"), [(2, 4), (3, 3), (2, 512)])
def test_manifest_matches_plain_trees(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block)
    monkeypatch.setattr(merkle, "ROUNDS_A_STAGE", 2)
    sizes = {None: 5, "": 1, "de": 77, "en": 64, "Zz": 2, "é": 13}
    rows = [(lang, i, digest(f"{lang}{i}"), f"{i}") for lang, n in sizes.items() for i in range(n)]
    rows += [("de", 3, digest("de3"), "3"), ("de", None, digest("none"), "x")]
    shuffled = random.Random(2).sample(rows, len(rows))
    out = merkle.manifest(spark.createDataFrame(shuffled, "lang string, key long, leaf string, root_of string"), "lang", "key", "leaf", fanout)
    out = out.withColumn("again", merkle.folded(F.col("leaf"))).withColumn("other", merkle.folded(F.sha2("leaf", 256))).withColumn("proof", merkle.proof_digest())
    order = lambda r: (r[1] is not None, r[1] or 0, r[2])
    trees = {lang: sorted((r for r in rows if r[0] == lang), key=order) for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))}
    subroots = {lang: tree_of([r[2] for r in own], fanout) for lang, own in trees.items()}
    root, last = tree_of([s for s, _ in subroots.values()], fanout)
    expected = sorted(
        (str(r), subroots[lang][0], root, digest("".join(subroots[lang][1][i] + last[k]))) for k, (lang, own) in enumerate(trees.items()) for i, r in enumerate(own)
    )
    got = out.collect()
    assert sorted((str((r["lang"], r["key"], r["leaf"], r["root_of"])), r["subroot"], r["root"], r["proof"]) for r in got) == expected
    assert all(r["again"] == root != r["other"] for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([("en", 1, digest("a"))], "lang string, key long, leaf string")
    (row,) = merkle.manifest(one, "lang", "key", "leaf").withColumn("proof", merkle.proof_digest()).collect()
    assert (row["root"], row["subroot"], row["steps"], row["proof"]) == (digest("a"), digest("a"), [], digest(""))
    assert merkle.manifest(one.filter("false"), "lang", "key", "leaf").count() == 0


def test_row_digest_separates_values(spark):
    rows = spark.createDataFrame([("ab", "c", None), ("a", "bc", None), ("é", "", 12)], "a string, b string, n int")
    got = [r[0] for r in rows.select(merkle.row_digest(F.col("a"), F.col("b"), F.col("n"))).collect()]
    assert got == [digest("2:ab1:c-"), digest("1:a2:bc-"), digest("2:é0:2:12")]


TEXTS = [None, "", "x", "short text", "has <M> inside", "näïve 日本語 🙂 " * 40, "a<P", "<S", "long " * 5000, "🙂"]


def expected_middle(key, text):
    text = text or ""
    h = [int(digest(f"1:{key}")[i : i + 8], 16) for i in range(0, 32, 8)]
    first, second = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    if h[3] % 100 < 20:
        return "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_chars", [3, 64, frames.FRAME_CHARS])
def test_middle_filling_matches_slices_and_restores(spark, frame_chars):
    rows = [(i, TEXTS[i % len(TEXTS)], "kept out") for i in range(120)] + [(7, "x", ""), (7, "x", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, frames string")
    out = frames.fill_in_middle(frames.compress_texts(docs, frame_chars=frame_chars))
    out = out.withColumn("text", frames.frames_text()).withColumn("sha", frames.frames_digest()).withColumn("back", frames.restored_digest())
    got = sorted((r["doc_id"], r["n"], r["form"], r["prefix_chars"] or 0, r["middle_chars"] or 0, r["text"], r["sha"], r["back"]) for r in out.collect())
    expected = []
    for key, text, _ in rows:
        form, prefix, middle, made = expected_middle(key, text)
        expected.append((key, len(text or ""), form, prefix or 0, middle or 0, made, digest(made), digest(text or "")))
    assert got == sorted(expected)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_only_cut_frames_are_opened():
    codec = frames.FrameCodec(10)
    stored, part = [], []
    codec.append(stored, "0123456789" * 8)
    opened = []
    read = codec._read
    codec._read = lambda frame: opened.append(frame["end"]) or read(frame)
    codec.append_range(part, stored, 15, 62)
    assert opened == [20, 70]
    assert "".join(map(read, part)) == ("0123456789" * 8)[15:62] and part[1]["data"] is stored[2]["data"]


def test_no_texts(spark):
    assert frames.fill_in_middle(frames.compress_texts(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
