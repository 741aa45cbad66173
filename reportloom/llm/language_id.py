"""Language identification by cross-parsing with suffix automata.

A suffix automaton of labelled text accepts every substring of that text. A document is parsed greedily into the
longest phrases that each language's automaton accepts; the language in which it needs the fewest phrases, weighted by
what a phrase costs there (the logarithm of the automaton's text length), wins. Many stretches of text are parsed in
step, so one array operation advances all of them by a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import chunks

#: At most this many excerpts of this many characters are learned for a language.
EXCERPTS = 64
EXCERPT_CHARS = 600
#: Size of the automata's alphabet: a break, some symbols that all rarer letters share, and the most frequent training
#: letters. The shared symbols keep apart languages whose scripts have more letters than fit.
SYMBOLS = 63
SHARED = 16
#: Longer texts are parsed in stretches of this many characters, side by side.
STRETCH = 512


@dataclass
class LanguageModel:
    """Automata of all languages in one transition table."""

    names: list[str]
    symbol: np.ndarray
    moves: np.ndarray
    roots: np.ndarray
    costs: np.ndarray


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions (state, symbol) -> state of the automaton of all substrings; state 0 is the root, -1 is no move."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    table = np.full((len(moves), width), -1, np.int32)
    for state, out in enumerate(moves):
        for c, to in out.items():
            table[state, c] = to
    return table


def labelled_excerpts(docs: DataFrame, text: Column, lang: Column, key: Column) -> DataFrame:
    """For each language, one excerpt from each of up to `EXCERPTS` hash buckets of its documents: (lang, excerpt)."""
    begin = F.pmod(F.xxhash64(key, F.lit(1)), F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(1))).cast("int") + 1
    rows = docs.filter(text.isNotNull() & lang.isNotNull()).select(
        lang.alias("lang"), F.pmod(F.xxhash64(key), F.lit(EXCERPTS)).alias("bucket"),
        F.struct(F.xxhash64(key, F.lit(2)).alias("order"), F.lower(F.substring(text, begin, F.lit(EXCERPT_CHARS))).alias("excerpt")).alias("pick"),
    )
    return rows.groupBy("lang", "bucket").agg(F.min("pick").alias("pick")).select("lang", "bucket", "pick.excerpt")


def train(excerpts: list[tuple[str, str]]) -> LanguageModel:
    """Build one automaton per language from (language, excerpt) pairs."""
    texts: dict[str, str] = {}
    for lang, excerpt in excerpts:
        texts[lang] = texts.get(lang, "") + " " + excerpt
    texts = {k: v for k, v in sorted(texts.items()) if v.strip()}
    seen, often = np.unique(np.array([ord(c) for t in texts.values() for c in t if c.isalpha()], np.int64), return_counts=True)
    symbol = np.fromiter((chr(point).isalpha() and 1 + ord(chr(point).lower()[0]) % SHARED for point in range(0x110000)), np.uint8, 0x110000)
    for i, point in enumerate(seen[np.argsort(-often, kind="stable")][: SYMBOLS - 1 - SHARED]):
        symbol[[point, *(ord(c) for c in chr(point).upper() if len(chr(point).upper()) == 1)]] = i + 1 + SHARED
    tables, roots, size = [], [], 0
    for text in texts.values():
        symbols, _ = _letters(symbol, pa.array([text]))
        table = suffix_automaton(symbols.tolist(), SYMBOLS)
        tables.append(np.where(table >= 0, table + size, -1).astype(np.int32))
        roots.append(size)
        size += len(table)
    moves = np.concatenate(tables) if tables else np.zeros((0, SYMBOLS), np.int32)
    return LanguageModel(list(texts), symbol, moves, np.array(roots, np.int32), np.log2([len(t) + 1.0 for t in texts.values()]))


def _letters(symbol: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts as symbols, any run of other characters after a letter as one break; and each text's share."""
    symbols = symbol[np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)]
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    after = np.concatenate(([0], symbols[:-1])) > 0
    after[ends[:-1][ends[:-1] < len(symbols)]] = False
    kept = (symbols > 0) | after
    return symbols[kept], np.diff(np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], ends))])


def count_phrases(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Phrases of each text in each language (texts x languages); a text without letters has none."""
    symbols, sizes = _letters(model.symbol, texts)
    starts = np.cumsum(sizes) - sizes
    pieces = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    begin = starts[owner] + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    length = np.minimum(STRETCH, starts[owner] + sizes[owner] - begin)
    order = np.argsort(-length, kind="stable")
    owner, begin, length = owner[order], begin[order], length[order]
    states = np.repeat(model.roots[:, None], len(owner), axis=1)
    counts = np.ones(states.shape, np.int32)
    flat = model.moves.ravel()
    restart = model.moves[model.roots]
    restart = np.where(restart >= 0, restart, model.roots[:, None])
    running = np.searchsorted(-length, -np.arange(STRETCH), "left")
    for step in range(int(length[0]) if len(length) else 0):
        live = running[step]
        now = symbols[begin[:live] + step]
        following = flat[states[:, :live] * SYMBOLS + now]
        ended = following < 0
        counts[:, :live] += ended
        states[:, :live] = np.where(ended, restart[:, now], following)
    out = np.zeros((len(sizes), len(model.names)))
    np.add.at(out, owner, counts.T)
    return out


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every text: (`id_col`, `lang_pred`, `score`).

    `score` compares the winner's code length with those of the other languages, from 0 to 1. A text that is null or
    has no letter is `und` with score 0, as is every text if no language was learned. Ties go to the first language
    in code point order. Repeated rows are each returned; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, stop in chunks(batch.column(1)):
                part = batch.slice(start, stop - start)
                texts = part.column(1).fill_null("")
                names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
                if model.names:
                    bits = count_phrases(model, texts) * model.costs
                    lettered = bits.any(axis=1)
                    best = bits.argmin(axis=1)
                    likely = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
                    names[lettered], scores[lettered] = np.array(model.names, object)[best[lettered]], likely[lettered]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["id", "lang", "score"])

    out = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "id long, lang string, score double")
    return out.select(F.col("id").alias(id_col), F.col("lang").alias("lang_pred"), "score")


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on a bounded sample of the labelled rows: `EXCERPTS` excerpts of `EXCERPT_CHARS` characters a language."""
    excerpts = labelled_excerpts(docs, F.col(text_col), F.col(lang_col), F.col(id_col))
    return train([(r["lang"], r["excerpt"]) for r in sorted(excerpts.collect(), key=lambda r: (r["lang"], r["bucket"]))])
