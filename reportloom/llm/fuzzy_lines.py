"""Remove lines that repeat, exactly or nearly, across all documents.

Lines are normalised to their words of letters and digits, A-Z in lower case. Equal lines are one line from there on.
Two lines are linked when their edit similarity, counted in words, reaches a threshold.

An edit changes at most two pairs of adjacent words, so similar lines have a number of such pairs in common that
follows from their length. If all lines sort their pairs by one order, two similar lines must therefore share one
among their first few, and an equi-join on those finds every similar line. The order begins with rare pairs, as
counted over all documents, so few other lines meet.

Within a join key, lines are first linked to the key's smallest line. Only lines that this leaves in different groups
are then compared with each other, so a large family of near copies costs a link per member and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import Stages
from .components import connected_components
from .prefilter import rows_with_ids
from .words import ALPHANUMERIC, Words, chunks, mix, sequence_hashes, split_words

#: Pairs of words are counted in 2 ** BUCKET_BITS hash buckets.
BUCKET_BITS = 22
#: Lines that are sorted at once; their number takes the upper 20 bits of a sort key.
LINES = 1 << 20
CELL_BITS = 44
#: What is known of each distinct line besides its key.
LINE = ("length", "odd", "odd_too")


def word_parities(words: Words) -> list[np.ndarray]:
    """128 bits for each row, in two numbers: whether an odd number of its words has each of 128 hash values.

    An edit flips at most two of them.
    """
    bits = np.uint64(1) << (words.hashes & np.uint64(63))
    half = (words.hashes >> np.uint64(6)) & np.uint64(1)
    out = []
    for side in (0, 1):
        odd = np.bitwise_xor.reduceat(np.append(np.where(half == side, bits, np.uint64(0)), np.uint64(0)), words.bounds[:-1])
        odd[np.diff(words.bounds) == 0] = 0
        out.append(odd.view(np.int64))
    return out


def _split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, Words]]:
    """From (id, text) to the ids, positions and words of all lines, some at a time."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).cast(pa.large_string()).fill_null("")
        for start, stop in chunks(texts):
            lines = pc.split_pattern(texts.slice(start, stop - start), "\n")
            per_row = pc.list_value_length(lines).to_numpy()
            row = np.repeat(np.arange(start, stop), per_row)
            pos = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
            lines = lines.flatten()
            for at in range(0, len(row), LINES):
                part = slice(at, at + LINES)
                yield ids.take(pa.array(row[part])), pos[part], split_words(lines[part], ALPHANUMERIC)


def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, text) to the hashes of every line that has a word: (id, pos, key, length, odd, odd_too)."""
    for ids, pos, words in _split_lines(batches):
        length = np.diff(words.bounds)
        columns = [ids, pos.astype(np.int32), sequence_hashes(words).view(np.int64), length.astype(np.int32), *word_parities(words)]
        lines = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "pos", "key", "length", "odd", "odd_too"])
        yield lines.filter(pa.array(length > 0))


def _word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and bytes of each pair of adjacent words."""
    counts = np.diff(words.bounds)
    inner = np.ones(len(words.hashes), bool)
    inner[words.bounds[1:][counts > 0] - 1] = False
    at = np.flatnonzero(inner)
    hashes = mix(words.hashes[at] * np.uint64(3) + words.hashes[at + 1] if len(at) else words.hashes[:0])
    return np.repeat(np.arange(len(counts)), np.maximum(counts - 1, 0)), hashes, words.sizes[at] + words.sizes[at + 1] if len(at) else at


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, text) to the number of word pairs in each hash bucket: (bucket, n)."""
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    for _, _, words in _split_lines(batches):
        np.add.at(total, _word_pairs(words)[1] >> np.uint64(64 - BUCKET_BITS), 1)
    used = np.flatnonzero(total)
    for at in range(0, len(used), 100_000):
        part = used[at : at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["bucket", "n"])


def first_pairs(words: Words, levels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and cells of the word pairs of which lines with a similarity of `percent` / 100 share one.

    A line of n words and a similar one share at least n * (2 * percent - 100) / 100 - 1 of their pairs. Rows that are
    too short for any edit have no cells.
    """
    length = np.diff(words.bounds)
    row, hashes, sizes = _word_pairs(words)
    rarity = levels[hashes >> np.uint64(64 - BUCKET_BITS)].astype(np.uint64) << np.uint64(4) | (15 - np.minimum(sizes // 2, 15)).astype(np.uint64)
    order = np.sort(row.astype(np.uint64) << np.uint64(CELL_BITS) | rarity << np.uint64(CELL_BITS - 8) | hashes & np.uint64((1 << (CELL_BITS - 8)) - 1))
    pairs = np.maximum(length - 1, 0)
    place = np.arange(len(order)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    wanted = np.where(length * 100 // percent * (100 - percent) >= 100, 1 + length * (200 - 2 * percent) // 100, 0)
    fresh = np.concatenate(([True], order[1:] != order[:-1]))[: len(order)]
    kept = fresh & (place < np.repeat(wanted, pairs))
    return row[kept], (order[kept] & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


def shared_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (cell, key) sorted by both, those whose cell has several keys, each once."""
    cell = key = np.zeros(0, np.int64)

    def shared(cell: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        same = cell[1:] == cell[:-1]
        often = np.concatenate((same, [False])) | np.concatenate(([False], same))
        return pa.RecordBatch.from_arrays([pa.array(cell[often]), pa.array(key[often])], ["cell", "key"])

    for batch in batches:
        if batch.num_rows:
            cell, key = (np.concatenate((old, new.to_numpy())) for old, new in zip((cell, key), batch.columns))
            fresh = np.concatenate(([True], (cell[1:] != cell[:-1]) | (key[1:] != key[:-1])))
            cell, key = cell[fresh], key[fresh]
            end = np.searchsorted(cell, cell[-1])
            if end:
                yield shared(cell[:end], key[:end])
            cell, key = cell[end:], key[end:]
    if len(cell):
        yield shared(cell, key)


def spell_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each line of (key, line) with one character per word, so that edits of words are edits of characters."""
    for batch in batches:
        keys, lines = batch.column(0), batch.column(1)
        for start, stop in chunks(lines):
            words = split_words(lines.slice(start, stop - start), ALPHANUMERIC)
            letters = (words.hashes % np.uint64(40_000) + np.uint64(4096)).astype("<u2").tobytes().decode("utf-16-le")
            spelled = [letters[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
            yield pa.RecordBatch.from_arrays([keys.slice(start, stop - start), pa.array(spelled, pa.string())], ["key", "line"])


def _place() -> Column:
    """A line's document and position as one number, which aggregates keep in place where a struct makes them sort."""
    return F.col("id").cast("decimal(20,0)") * F.lit(1 << 31) + F.col("pos")


def pair_levels(texts: DataFrame) -> np.ndarray:
    """For each hash bucket, the logarithm (base 2, at most 15) of how often its word pairs occur in all texts."""
    counts = texts.mapInArrow(count_pairs, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).filter("n > 1")
    counts = counts.select("bucket", F.least(F.floor(F.log2("n")), F.lit(15)).cast("byte").alias("level")).toArrow()
    levels = np.zeros(1 << BUCKET_BITS, np.uint8)
    levels[counts["bucket"].to_numpy()] = counts["level"].to_numpy()
    return levels


def _cells(texts: DataFrame, percent: int) -> DataFrame:
    """The join keys that several distinct lines have: (cell, key)."""
    shared = texts.sparkSession.sparkContext.broadcast(pair_levels(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words in _split_lines(batches):
            row, cell = first_pairs(words, shared.value, percent)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sequence_hashes(words).view(np.int64)[row])], ["cell", "key"])

    cells = texts.mapInArrow(run, "cell long, key long").repartition("cell").sortWithinPartitions("cell", "key")
    return cells.mapInArrow(shared_cells, "cell long, key long")


def _alike(percent: int) -> Column:
    """Cheap conditions that similar lines meet, for the pair (key, length, odd, odd_too) and (key2, length2, ...)."""
    allowed = F.floor(F.greatest("length", "length2") * (100 - percent) / 100)
    flipped = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}2"))) for c in ("odd", "odd_too"))
    return (F.abs(F.col("length") - F.col("length2")) <= allowed) & (flipped <= 2 * allowed)


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose texts need few enough edits, counted over the whole lines."""
    both = pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("x")), "a").join(
        texts.select(F.col("key").alias("b"), F.col("line").alias("y")), "b"
    )
    allowed = f"cast(floor(greatest(length(x), length(y)) * {100 - percent} / 100) as int)"
    # Most near copies differ in a few words, which a narrow band around the diagonal finds; the others take a wider one.
    narrow, wide = (F.expr(f"levenshtein(x, y, {most})") for most in (f"least(16, {allowed})", allowed))
    return both.filter((narrow >= 0) | (wide >= 0)).select("a", "b")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Find the lines of each document that repeat a line kept elsewhere.

    Returns one row per input row: `id_col`, `n_lines`, `n_kept` and `removed` (positions, from 0, of lines to leave
    out). Of each connected group of equal or similar lines, the occurrence with the smallest id and position is kept.
    Lines without any word always stay. A null text has no lines, an empty text one. Ids must be
    unique. Other columns are ignored. Distinct lines are told apart by 64-bit hashes.
    """
    stages = Stages(docs.sparkSession, "fuzzy-lines")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    places = stages.write(texts.mapInArrow(hash_lines, "id long, pos int, key long, length int, odd long, odd_too long"))
    lines = stages.write(
        places.groupBy("key", *LINE).agg(F.count("*").alias("copies"), F.min(_place()).alias("first"))
    )
    live = stages.write(_cells(texts, percent).join(lines.select("key", *LINE), "key"))
    low = live.groupBy("cell").agg(F.min(F.struct("key", *LINE)).alias("low"))
    low = low.select("cell", *(F.col(f"low.{c}").alias(f"{c}2") for c in ("key", *LINE)))
    stars = live.join(low, "cell").filter("key <> key2").filter(_alike(percent))
    stars = stars.select(F.col("key").alias("a"), F.col("key2").alias("b")).distinct()

    def links(pairs: DataFrame) -> DataFrame:
        pairs = stages.write(pairs)
        wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
        first = lines.join(wanted, "key").withColumn("pos", F.pmod("first", F.lit(1 << 31)).cast("int"))
        where = stages.write(first.select("key", F.expr("(first - pos) div (1L << 31)").alias("id"), "pos"))
        found = rows_with_ids(texts, where).select("id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        found = found.join(where, ["id", "pos"]).select("key", "line")
        words = stages.write(found.mapInArrow(spell_lines, "key long, line string"))
        return stages.write(_verified(pairs, words, percent))

    near = links(stars)
    groups = connected_components(near, stages).withColumnRenamed("node", "key")
    grouped = stages.write(live.join(groups, "key", "left").select("cell", "key", *LINE, F.coalesce("component", "key").alias("group")))
    # Only cells whose members are still in different groups can hold further links.
    mixed = grouped.groupBy("cell").agg(F.min("group").alias("g1"), F.max("group").alias("g2")).filter("g1 <> g2")
    left = grouped.join(mixed.select("cell"), "cell")
    right = left.select("cell", *(F.col(c).alias(f"{c}2") for c in ("key", *LINE, "group")))
    rest = left.join(right, "cell").filter("key > key2 and `group` <> group2").filter(_alike(percent))
    rest = rest.select(F.col("key").alias("a"), F.col("key2").alias("b")).distinct().join(stars, ["a", "b"], "left_anti")
    groups = connected_components(near.union(links(rest)), stages).withColumnRenamed("node", "key")
    labelled = lines.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    kept = labelled.groupBy("component").agg(F.min("first").alias("kept"), F.sum("copies").alias("all")).filter(F.col("all") > 1)
    doomed = labelled.join(kept, "component").select("key", "kept")
    removed = places.join(doomed, "key").filter(_place() != F.col("kept"))
    removed = removed.groupBy("id").agg(F.array_sort(F.collect_list("pos")).alias("removed"))
    counts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.size(F.split(text_col, "\n")), F.lit(0)).alias("n_lines"))
    none = F.array().cast("array<int>")
    return counts.join(removed, "id", "left").withColumn("removed", F.coalesce("removed", none)).select(
        F.col("id").alias(id_col), "n_lines", (F.col("n_lines") - F.size("removed")).alias("n_kept"), "removed"
    )


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines at the given positions."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(removed, i)), "\n")
