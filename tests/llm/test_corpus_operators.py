"""Corpus operators against brute-force versions and exact round trips. All texts here are made up for the tests."""

import gzip
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reportloom.llm import (
    fuzzy_lines, kd_shards, language_id, near_duplicates, phrase_index, quality, source_mixture, token_counts, vector_search, web_archive,
)
from reportloom.llm.components import connected_components
from reportloom.llm.words import SPACED, Words, split_words
from reportloom.session import Stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, key string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def make_texts():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(20, 120))) for _ in range(60)]
    for i in range(20):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "Changed"
        texts += [" ".join(words), re.sub("[a-z]", lambda m: m[0].upper(), texts[i]).replace(" ", "\n")]
    return [*texts, None, "", "  \t\n", "one two", "ONE  two", "!?", "x " * 5000, texts[0]]


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with odd texts and further columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 9 == 0 else "ab"[i % 2], None if i % 7 == 0 else f"s{i % 3}", 0, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_words_match_regular_expression(texts):
    words = split_words(pa.array(texts), SPACED)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) for t in texts]
    assert [len(words.of(i)) for i in range(len(texts))] == [len(e) for e in expected]
    by_hash = dict(zip(words.hashes.tolist(), [w for e in expected for w in e], strict=True))
    assert [by_hash[h] for h in words.hashes.tolist()] == [w for e in expected for w in e]
    assert len(by_hash) == len({w for e in expected for w in e})


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, percent=85).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == label
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_a_large_family_of_near_copies_matches_all_pairs(spark):
    rng = random.Random(5)
    template = [f"w{i}" for i in range(60)]
    family = []
    for _ in range(700):
        copy = list(template)
        for at in rng.sample(range(60), rng.randint(0, 4)):
            copy[at] = f"x{rng.randrange(1000)}"
        family.append(copy)
    assert len({tuple(c) for c in family}) > near_duplicates.REGION
    sets = [{tuple(c[i : i + 5]) for i in range(56)} for c in family]
    columns = {s: i for i, s in enumerate(set().union(*sets))}
    member = np.zeros((len(sets), len(columns)), np.float32)
    for row, shingles in enumerate(sets):
        member[row, [columns[s] for s in shingles]] = 1
    shared = member @ member.T
    linked = 100 * shared >= 80 * (2 * 56 - shared)
    label = np.arange(len(sets))
    while (lower_label := np.where(linked, label, len(sets)).min(axis=1)).tolist() != label.tolist():
        label = lower_label
    docs = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(family)], "doc_id long, text string")
    for thorough in (False, True):
        found = near_duplicates.near_duplicates(docs, percent=80, thorough=thorough)
        assert [r["component_id"] for r in found.orderBy("doc_id").collect()] == label.tolist()


def test_crowded_regions_miss_no_more_at_lower_thresholds(docs, monkeypatch):
    missed = lambda percent: (1 - (percent / 100) ** near_duplicates.deeper_values(percent)) ** near_duplicates.TREES
    assert near_duplicates.deeper_values(85) == near_duplicates.DEEP and missed(80) <= missed(85) < 1e-4
    whole = sorted(near_duplicates.near_duplicates(docs, percent=80).collect())
    monkeypatch.setattr(near_duplicates, "REGION", 1)
    assert sorted(near_duplicates.near_duplicates(docs, percent=80).collect()) == whole


def test_components_of_long_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long"), Stages(spark, "test"))
    assert {r["node"]: r["component"] for r in out.collect()} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_benchmark_overlap_matches_scan(spark, docs, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    items = [("i1", " ".join(texts[3].split()[4:19])), ("i2", "one two"), ("i3", None), ("i4", "no such words anywhere"), (None, "x"), ("i2", "one two")]
    hits = {i: set() for i in range(len(texts))}
    names = {i: set() for i in range(len(texts))}
    for name, item in items:
        w = words(item) if name else []
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            for i, t in enumerate(texts):
                own = words(t)
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == w[k : k + size]:
                        hits[i] |= set(range(at, at + size))
                        names[i].add(name)
    found = phrase_index.benchmark_overlap(docs, spark.createDataFrame(items, "item_id string, text string"))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    assert got == {i: (len(words(t)), len(hits[i]), sorted(names[i])) for i, t in enumerate(texts)}
    assert any(hits.values())


def test_proximity_search_allows_slack(spark):
    docs = spark.createDataFrame([(1, "red fox jumps over"), (2, "red old fox jumps"), (3, "fox a b c d red")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "red fox jumps")], "item string, text string")
    index = phrase_index.build_index(docs, "doc_id", "text")
    assert {r["id"] for r in phrase_index.search_phrases(index, items).collect()} == {1}
    assert {r["id"] for r in phrase_index.search_phrases(index, items, slack=1).collect()} == {1, 2}


def test_mixture_meets_targets(docs, texts):
    rows = source_mixture.mix_sources(docs).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source_size"], []).append(r)
    assert sum(v[0]["target"] for v in by_source.values()) == pytest.approx(sum(sizes.values()))
    for members in by_source.values():
        assert abs(sum(r["taken"] for r in members) - members[0]["target"]) <= max(r["size"] for r in members)


def test_targets_reshare_what_small_sources_cannot_give(spark):
    totals = spark.createDataFrame([("a", 100), ("b", 10), (None, 100)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_mixture.source_targets(totals, (1, 2, 3), 3).collect()}
    assert got == {"a": 45.0, "b": 30.0, None: 135.0}


def test_shards_are_balanced_and_gapless(docs, texts):
    rows = kd_shards.kd_tree_shards(docs.filter("doc_id <> 106"), 4).collect()
    assert len(rows) == len(texts) - 1
    total = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(total) - min(total) < 2 * max(r["size"] for r in rows)
    for s in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1 for r in rows)


def test_token_counts_match_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    definition = open(path, encoding="utf-8").read()
    odd = ["a<|endoftext|>b", " \n\n x", "don't 'tis ''s", "日本 12３", "🙂 ok", "՘x"]
    counter = token_counts.TokenCounter(definition, token_counts.whole_tokens(definition))
    assert counter.count(odd) == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in odd]
    assert counter.pieces("so it's\n\n🙂! fine<|endoftext|>") == ["so", " it", "'s", "\n\n🙂!", " fine", "<|endoftext|>"]
    rng = random.Random(3)
    parts = [*"\n\t \u3000\x85\x1c\u200b\ufeff\u1680\u180e🙂é१2!", "  ", "the", "'s", "안녕", "हिन्दी", "ệ", "عربي", "<|endoftext|>"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(5000)]
    assert counter.count(mixed) == [len(e.ids) for e in tokenizer.encode_batch(mixed, add_special_tokens=False)]
    long = ["x" * 100_000 + "🙂", " " * 100_000 + "안녕", "🙂 " * 50_000]
    assert counter.count(long) == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in long]
    assert max(map(len, counter.known)) <= token_counts.LONGEST


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 2, 1, 2]
    table = language_id.suffix_automaton(text, 4)
    inside = {tuple(text[a:b]) for a in range(9) for b in range(a, 9)}
    for candidate in [c for n in range(1, 5) for c in np.ndindex(*[3] * n)]:
        state = 0
        for symbol in candidate:
            state = table[state, symbol] if state >= 0 else -1
        assert (state >= 0) == (candidate in inside)


def test_language_and_quality_on_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string"))
    found = language_id.identify(docs, language_id.learn_languages(docs.filter(fold % 3 != 1))).join(docs, "doc_id").filter(fold % 3 == 1)
    assert found.filter("lang_pred = lang").count() > 0.95 * found.count()
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scores = quality.score_quality(docs, quality.train_quality(docs, labels.filter(fold % 5 != 0))).join(labels.filter(fold % 5 == 0), "doc_id").collect()
    good, bad = ([r["score"] for r in scores if r["label"] == y] for y in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) > 0.95


def test_unknown_languages(docs):
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, language_id.learn_languages(docs)).collect()}
    assert {i for i, lang in got.items() if lang == "und"} == {100, 101, 102, 105}


def test_languages_in_many_scripts(spark):
    """Made-up sentences; Chinese, Korean and Hindi have more letters than the alphabet keeps apart."""
    rng = random.Random(8)
    scripts = {"zh": (0x4E00, 3000, 2), "ko": (0xAC00, 2000, 3), "hi": (0x0905, 48, 4), "ru": (0x0430, 32, 6), "en": (0x61, 26, 6)}
    rows = []
    for lang, (first, count, size) in scripts.items():
        words = ["".join(chr(first + rng.randrange(count)) for _ in range(size)) for _ in range(150)]
        rows += [(len(rows) + i, " ".join(rng.choices(words, range(150, 0, -1), k=60)), lang) for i in range(60)]
    docs = spark.createDataFrame(rows + [(1000, "x" * 3_000_000, None)], "doc_id long, text string, lang string")
    learned = language_id.learn_languages(docs.filter("doc_id % 3 <> 1"))
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, learned).collect()}
    held_out = [(lang, got[i]) for i, _, lang in rows if i % 3 == 1]
    assert sum(a == b for a, b in held_out) > 0.97 * len(held_out)


def test_vector_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 310)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [1.0]), (404, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = vector_search.usable_vectors(table, "vec_id", "embedding")
    got = {}
    for r in sorted(vector_search.search(vectors, vectors.filter("id % 50 = 0"), 5).collect(), key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got[0] == [300, 301, 302, 303, 304] and got[300] == [0, 301, 302, 303, 304]
    x = np.array([np.float32(v) for _, v in rows[:310]], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert got[50] == [int(i) for i in np.argsort(-np.round(x @ x[50], 12), kind="stable") if i != 50][:5]


def test_archive_round_trip(spark, scratch_dir):
    html = ["<p>a</p>", "é" * 90_000, None, "", "<p>a</p>", "WARC/1.1\r\n\r\n0\r\n", "<p>a</p>"]
    pages = spark.createDataFrame([(i, "http://x.example/\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    web_archive.write_archive(pages.repartition(2), f"{scratch_dir}/archive")
    payloads = {r["record_id"]: r["payload"] for r in web_archive.read_archive(spark, f"{scratch_dir}/archive").filter("kind = 'response'").collect()}
    assert {int(k.split(":")[2][:-1]): bytes(v) for k, v in payloads.items()} == {i: (html[i] or "").encode() for i in (1, 3, 5, 6)}
    got = {r["page_id"]: r for r in web_archive.archive_digests(spark, f"{scratch_dir}/archive").collect()}
    assert [got[i]["refers_to"] for i in range(7)] == [6, None, 3, None, 6, None, None]
    for i, h in enumerate(html):
        assert got[i]["payload_bytes"] == len((h or "").encode())
        assert got[i]["payload_digest"] == __import__("base64").b32encode(hashlib.sha1((h or "").encode()).digest()).decode()


def test_file_with_a_member_for_each_record():
    records = [web_archive._record({"WARC-Type": "response", "WARC-Record-ID": i}, b"x" * size) for i, size in enumerate((0, 5, 70_000, 3))]
    data = b"".join(gzip.compress(r + b"\r\n\r\n") for r in records)
    assert [(f["warc-record-id"], len(c)) for f, c in web_archive.parse_records(data)] == [("0", 0), ("1", 5), ("2", 70_000), ("3", 3)]


def test_cut_chunks_are_an_error():
    assert web_archive.unchunk(web_archive.chunk(b"x" * 40_000)) == b"x" * 40_000
    with pytest.raises(ValueError):
        web_archive.unchunk(web_archive.chunk(b"x" * 40_000)[:-9])


def test_word_parities_match_counts():
    rng = np.random.default_rng(3)
    counts = [1, 2, 0, 127, 128, 1000, 0]
    bounds = np.concatenate(([0], np.cumsum(counts)))
    hashes = rng.integers(0, 2**64, bounds[-1], dtype=np.uint64)
    low, high = fuzzy_lines.word_parities(Words(hashes, bounds))
    for row in range(len(counts)):
        values = [int(h) % 128 for h in hashes[bounds[row] : bounds[row + 1]]]
        assert int(low[row]) % 2**64 + (int(high[row]) % 2**64 << 64) == sum(1 << i for i in range(128) if values.count(i) % 2)


def test_repeated_lines(spark):
    line = "one two three four five six seven eight nine ten"
    rows = [(1, f"{line}\nshort line"), (2, f"another line that stands alone here\n{line.upper()}!"), (3, None), (4, ""), (5, line)]
    got = {r["doc_id"]: (r["n_lines"], r["removed"]) for r in fuzzy_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (2, []), 2: (2, [1]), 3: (0, []), 4: (1, []), 5: (1, [0])}


def removed_lines(spark, texts):
    found = fuzzy_lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {(r["doc_id"], pos) for r in found.collect() for pos in r["removed"]}


def test_short_lines_and_lines_without_spaces_repeat(spark):
    texts = ["All rights reserved.\n---\n\nMenu", "all rights reserved\n---\n\n今日は天気がいいですね", "Menu!\n今日は天気がいいですね\nMenus"]
    assert removed_lines(spark, texts) == {(1, 0), (2, 0), (2, 1)}


def test_an_insertion_into_a_long_line_counts_once(spark):
    words = "".join(chr(5000 + i) for i in range(2060))
    lines = [words[:2000], words[2000:] + words[:2000], words[400:2000], words[401:2000]]
    pairs = spark.createDataFrame([(0, 1), (0, 2), (0, 3)], "a long, b long")
    similar = fuzzy_lines._verified(pairs, spark.createDataFrame(list(enumerate(lines)), "key long, line string"), 80)
    assert {r["b"] for r in similar.collect()} == {1, 2}


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_changed_lines_match_all_pairs(spark):
    rng = random.Random(11)
    common = ["the", "of", "and", "to", "in"]
    word = lambda: rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8)))
    lines = []
    for size in [4, 5, 5, 6, 7, 9, 10, 10, 11, 14, 15, 16, 20, 25, 40, 60, 100] * 3:
        line = [word() for _ in range(size)]
        lines.append(line)
        for share in (0.1, 0.2, 0.2, 0.25):
            copy = list(line)
            for place in rng.sample(range(size), max(1, int(size * share))):
                copy[place] = rng.choice(["", word(), word(), f"{copy[place]} {word()}"])
            lines.append(" ".join(copy).split())
    label = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            longest = max(len(lines[a]), len(lines[b]))
            if 5 * abs(len(lines[a]) - len(lines[b])) <= longest and 5 * word_edits(lines[a], lines[b]) <= longest:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    expected = {(i, 0) for i, first in enumerate(label) if first != i}
    assert len(expected) > 100
    assert removed_lines(spark, [" ".join(line) for line in lines]) == expected


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    labels = spark.createDataFrame([], "doc_id long, label int")
    for out in (
        near_duplicates.near_duplicates(none), phrase_index.benchmark_overlap(none, none.select(F.col("id").alias("item_id"), "text")),
        source_mixture.mix_sources(none), kd_shards.kd_tree_shards(none, 4), language_id.identify(none, language_id.learn_languages(none)),
        quality.score_quality(none, quality.train_quality(none, labels)), fuzzy_lines.repeated_lines(none),
        vector_search.search(*[none.select(F.col("doc_id").alias("id"), F.array().cast("array<double>").alias("vector"))] * 2),
    ):
        assert out.count() == 0


def test_pipeline_stages_keep_columns_and_drop_copies(spark, docs, texts, scratch_dir):
    spark.createDataFrame([("i1", " ".join(texts[3].split()[4:19]))], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    now, ids = docs, []
    for _, stage in corpus_pipeline.STAGES[:4]:
        now = stage(spark, now, scratch_dir)
        assert now.columns == docs.columns
        ids.append({r["doc_id"] for r in now.select("doc_id").collect()})
    assert 100 not in ids[0] and 3 in ids[1] and 61 not in ids[1] and 3 not in ids[2]


def test_whole_pipeline_keeps_clashing_columns(spark, docs, scratch_dir):
    extra = {name: F.lit(name) for name in ("copy", "repeats", "_bucket", "bucket", "col", "row")}
    clashing = docs.withColumns(extra)
    clashing.union(clashing.filter("doc_id = 5")).write.parquet(f"{scratch_dir}/documents.parquet")
    docs.select(F.lit("i").alias("item_id"), F.lit("no such words anywhere").alias("text")).limit(1).write.parquet(f"{scratch_dir}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch_dir)
    assert {"doc_id", "shard", "slot"} <= set(out.columns) and 0 < out.count() < 3 * clashing.count()
    mixed = corpus_pipeline.mix_by_source(spark, clashing, scratch_dir)
    assert mixed.columns == clashing.columns
    assert mixed.filter(" or ".join(f"{name} <> '{name}'" for name in extra)).count() == 0


def test_word_pairs_are_counted_over_all_documents(spark):
    # 9 million words, made up for the test: every document holds the same pair of words.
    docs = spark.range(4500).selectExpr("id", "repeat('same pair\\n', 1000) AS text")
    levels = fuzzy_lines.pair_levels(docs)
    assert levels.max() == 15 and (levels > 0).sum() == 1
    rare = spark.range(16).selectExpr("id", "'rare pair' AS text")
    assert sorted(x for x in fuzzy_lines.pair_levels(docs.union(rare)).tolist() if x) == [4, 15]
