"""A positional inverted index over documents, and phrase search for benchmark contamination.

The index is a table of segments. A segment holds the postings of about a megabyte of whole documents: for every
word, the sorted positions at which it occurs, counted through the segment. A phrase is found by starting from the
postings of its rarest word in the segment and intersecting them with those of its next rarest words, each shifted by
its offset in the phrase; all phrases are looked up at once. With a slack, words may lie that far from their exact
place (proximity). Segments are searched where they lie, so postings are never shuffled, and a frequent word or
passage only adds to the segments that contain it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Stages
from .words import ALPHANUMERIC, chunks, split_words

#: Bytes of phrase texts that are sent to the executors at once; larger phrase tables are searched in several passes.
PHRASE_BYTES = 4 << 20


def build_index(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Segments: ids and word counts of their documents, distinct word hashes, their frequencies and positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(1)):
                words = split_words(batch.column(1).slice(start, stop - start), ALPHANUMERIC)
                bits = max(1, int(len(words.hashes)).bit_length())
                # Word hash above, position below: one plain sort gives all postings in order.
                keys = np.sort((words.hashes >> np.uint64(bits) << np.uint64(bits)) | np.arange(len(words.hashes), dtype=np.uint64))
                terms = keys >> np.uint64(bits)
                first = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))) if len(keys) else np.zeros(0, np.int64)
                row = {
                    "ids": [batch.column(0).slice(start, stop - start).to_pylist()],
                    "counts": [np.diff(words.bounds).tolist()],
                    "bits": [bits],
                    "terms": [terms[first].tobytes()],
                    "frequencies": [np.diff(np.append(first, len(keys))).astype(np.uint32).tobytes()],
                    "positions": [(keys & np.uint64((1 << bits) - 1)).astype(np.uint32).tobytes()],
                }
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(row.values(), [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.binary(), pa.binary(), pa.binary()], strict=True)],
                    names=list(row),
                )

    schema = "ids array<long>, counts array<int>, bits int, terms binary, frequencies binary, positions binary"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)


def cut_phrases(texts: list[str | None], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of `length` words of each text: (hashes, words in the run, index of the text).

    A text with fewer words, but not none, gives one run of all its words.
    """
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    hashes, sizes, owners = [np.zeros((0, length), np.uint64)], [], []
    for i in range(len(texts)):
        own = words.of(i)
        size = min(length, len(own))
        if size:
            runs = np.lib.stride_tricks.sliding_window_view(own, size)
            hashes.append(np.pad(runs, ((0, 0), (0, length - size))))
            sizes += [size] * len(runs)
            owners += [i] * len(runs)
    return np.concatenate(hashes), np.array(sizes, np.int64), np.array(owners, np.int64)


def _find(keys: np.ndarray, bits: int, ends: np.ndarray, phrases: np.ndarray, sizes: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """All places of the phrases in a segment: (phrase, position of its first word)."""
    shift = np.uint64(bits)
    terms = phrases >> shift
    known, where = np.unique(terms, return_inverse=True)
    low = np.searchsorted(keys, known << shift)
    often = np.searchsorted(keys, (known << shift) | np.uint64((1 << bits) - 1), "right") - low
    where = where.reshape(terms.shape)
    used = np.arange(terms.shape[1]) < sizes[:, None]
    frequency = np.where(used, often[where], np.iinfo(np.int64).max)
    alive = np.flatnonzero(frequency.min(axis=1) > 0)
    order = np.argsort(frequency[alive], axis=1, kind="stable")
    rarest = where[alive, order[:, 0]]
    which = np.repeat(np.arange(len(alive)), often[rarest])
    at = np.arange(len(which)) - np.repeat(np.cumsum(often[rarest]) - often[rarest], often[rarest]) + low[rarest][which]
    anchor = (keys[at] & np.uint64((1 << bits) - 1)).astype(np.int64)
    document = np.searchsorted(ends, anchor, "right")
    first, last = np.concatenate(([0], ends))[document], ends[document] - 1
    start = anchor - order[which, 0]
    fits = (start >= first - slack) & (start + sizes[alive[which]] - 1 <= last + slack)
    which, start, first, last = which[fits], start[fits], first[fits], last[fits]
    for rank in range(1, terms.shape[1]):
        offset = order[which, rank]
        real = used[alive[which], offset]
        base = terms[alive[which], offset] << shift
        earliest, latest = np.maximum(start + offset - slack, first), np.minimum(start + offset + slack, last)
        near = np.minimum(np.searchsorted(keys, base | np.maximum(earliest, 0).astype(np.uint64)), len(keys) - 1)
        keep = ~real | ((earliest <= latest) & (keys[near] <= (base | np.maximum(latest, 0).astype(np.uint64))))
        which, start, first, last = which[keep], start[keep], first[keep], last[keep]
    return alive[which], np.maximum(start, first)


def search_phrases(index: DataFrame, items: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """Find every run of `length` consecutive words of each item in the indexed documents.

    `items` has (item, text). Returns one row per document, item and pass: `id`, `item` and `words`, the positions in
    the document that lie in a match. With `slack` 0, matches are exact phrases; otherwise each word may be up to that
    many words away from its place. Items without words match nothing.
    """
    spark = index.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PHRASE_BYTES) or 1
    found = None
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).select("item", "text").collect()
        phrases = spark.sparkContext.broadcast((*cut_phrases([r["text"] for r in part], length), [r["item"] for r in part]))

        def run(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            runs, sizes, owners, names = phrases.value
            for batch in batches:
                for i in range(batch.num_rows):
                    ids, counts, bits, *packed = (batch.column(k)[i] for k in range(6))
                    terms, frequencies, positions = (np.frombuffer(p.as_buffer(), t) for p, t in zip(packed, (np.uint64, np.uint32, np.uint32), strict=True))
                    out = {"id": [], "item": [], "words": []}
                    if len(positions) and len(runs):
                        keys = np.repeat(terms << np.uint64(bits.as_py()), frequencies) | positions
                        ends = np.cumsum(counts.values.to_numpy())
                        phrase, start = _find(keys, bits.as_py(), ends, runs, sizes, slack)
                        document = np.searchsorted(ends, start, "right")
                        pairs = document * len(names) + owners[phrase]
                        order = np.argsort(pairs, kind="stable")
                        cuts = np.flatnonzero(np.diff(pairs[order])) + 1
                        for group in np.split(order, cuts) if len(order) else []:
                            d = document[group[0]]
                            begin, end = (int(ends[d - 1]) if d else 0), int(ends[d])
                            marks = np.zeros(end - begin + 1, np.int64)
                            np.add.at(marks, start[group] - begin, 1)
                            np.add.at(marks, np.minimum(start[group] + sizes[phrase[group]], end) - begin, -1)
                            out["id"].append(ids.values[int(d)].as_py())
                            out["item"].append(names[owners[phrase[group[0]]]])
                            out["words"].append(np.flatnonzero(np.cumsum(marks)[:-1]).tolist())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(out["id"], pa.int64()), pa.array(out["item"], pa.string()), pa.array(out["words"], pa.list_(pa.int32()))],
                        names=list(out),
                    )

        hits = index.mapInArrow(run, "id long, item string, words array<int>")
        found = hits if found is None else found.union(hits)
    return found


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Report which words of each document occur in runs of `length` words of benchmark items.

    Returns one row per document: `id_col`, `n_words`, `n_hit` (words inside any match), `items` (ids of matching
    items as strings, sorted) and `contaminated`. Null and empty texts have no words. Items with the same id count
    once. Ids of documents are expected to be unique; rows that repeat an id are each returned, with their hits
    merged. Other columns are ignored.
    """
    stages = Stages(docs.sparkSession, "phrase-index")
    index = stages.write(build_index(docs, id_col, text_col))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    hits = search_phrases(index, items.filter("item is not null and text is not null"), length)
    merged = hits.groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("words"))).alias("words"), F.array_sort(F.collect_set("item")).alias("items")
    ).select("id", F.size("words").alias("n_hit"), "items")
    counts = index.select(F.inline(F.arrays_zip("ids", "counts"))).select(F.col("ids").alias("id"), F.col("counts").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counts.join(merged, "id", "left").select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"),
    )
