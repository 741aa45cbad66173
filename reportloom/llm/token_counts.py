"""Exact token counts for byte-level BPE tokenizers, with a shortcut for words that are one token.

Before any text is read, every string of the vocabulary is encoded once; those that come out as a single token are
proven to be whole tokens. Texts are then split into pre-tokens, the proven ones count one each by a lookup, and only
the rest go through the tokenizer's merges, once per distinct string and worker.

Special strings are looked up whole. A word with a character on whose kind Unicode versions disagree is looked up with
the white space before it, and the tokenizer itself finds its pre-tokens: no pre-token goes on after a word, and none
begins in the white space before one and ends in the next.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the tokenizer cuts text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters outside these ranges may be letters or digits in one Unicode version and unassigned in another.
SETTLED = r"\u0000-\u0557\u2000-\u206F\u20A0-\uA7CD"
#: Words with the white space before them, and white space at the end. The two characters are white space in some versions.
SPACED_WORDS = r"\s*+[^\s\u1680\u180E]++|\s++$"
DOUBTFUL_SPACE = r"[\u1680\u180E]"
#: A worker forgets its merged strings when it has this many, and longer ones at once, to bound its memory.
REMEMBERED, LONGEST = 400_000, 200


def whole_tokens(tokenizer_json: str) -> list[str]:
    """Vocabulary strings that the tokenizer encodes as exactly one token."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = {t["content"] for t in json.loads(tokenizer_json)["added_tokens"]}
    strings = [tokenizer.decoder.decode([token]) for token in tokenizer.get_vocab() if token not in special]
    strings = [s for s in strings if s and "\ufffd" not in s]
    return [s for s, e in zip(strings, tokenizer.encode_batch(strings, add_special_tokens=False), strict=True) if len(e.ids) == 1]


class TokenCounter:
    """Counts the tokens of texts as the tokenizer does, special strings in the text included."""

    def __init__(self, tokenizer_json: str, whole: list[str]):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.split = regex.compile(PRE_TOKENS).findall
        special = sorted((t["content"] for t in json.loads(tokenizer_json)["added_tokens"]), key=len, reverse=True)
        self.sections = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split if special else lambda text: [text]
        self.special = set(special)
        self.unusual = regex.compile(f"[^{SETTLED}]").search
        self.words = regex.compile(SPACED_WORDS).findall
        self.doubtful = regex.compile(DOUBTFUL_SPACE).search
        self.whole = dict.fromkeys(whole, 1)
        self.known = dict(self.whole)

    def pieces(self, text: str) -> list[str]:
        """Parts of the text whose token counts add up to that of the text."""
        out = []
        for section in self.sections(text):
            if section in self.special or self.doubtful(section):
                out.append(section)
            elif not self.unusual(section):
                out += self.split(section)
            else:
                for unusual, words in groupby(self.words(section), lambda word: self.unusual(word) is not None):
                    out += words if unusual else self.split("".join(words))
        return out

    def count(self, texts: list[str]) -> list[int]:
        pieces = [self.pieces(t) for t in texts]
        fresh = list(set().union(*pieces) - self.known.keys())
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known = dict(self.whole)
            fresh = list(set().union(*pieces) - self.known.keys())
        for start in range(0, len(fresh), 10_000):
            part = fresh[start : start + 10_000]
            self.known.update(zip(part, (len(e) for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)), strict=True))
        counts = [sum(map(self.known.__getitem__, p)) for p in pieces]
        for piece in fresh:
            if len(piece) > LONGEST:
                del self.known[piece]
        return counts


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str, whole: tuple[str, ...]) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(tokenizer_json, list(whole))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count bytes and tokens of every whole text: (`id_col`, `n_bytes`, `n_tokens`).

    `tokenizer_file` is read once, where the job is started. No begin, end or other special tokens are added. A null
    or empty text has 0 of both; repeated rows are each returned; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, tuple(whole_tokens(definition))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = part.column(1).fill_null("")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(counter.count(texts.to_pylist()), pa.int64())],
                    names=["id", "n_bytes", "n_tokens"],
                )

    out = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "id long, n_bytes long, n_tokens long")
    return out.withColumnRenamed("id", id_col)
