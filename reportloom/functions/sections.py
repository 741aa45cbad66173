"""Report texts split into records and sections, many texts at a time.

Nested column expressions read a report's text again and again for each of its sections, so this is done on Arrow batches
that Spark hands over. Cells are cut from the bytes of all texts of a batch at once; only texts with quotes in odd places
are split one by one.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .text import CELL_PATTERN, RECORD_PATTERN

# Texts in which quotes enclose whole cells: there, Python's CSV reader and the patterns agree.
_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_PLAIN = re.compile(rf"(?:{_CELL}(?:,|\r?\n))*+{_CELL}\Z")
_RECORDS, _CELLS = (re.compile(p.replace(r"\z", r"\Z")) for p in (RECORD_PATTERN, CELL_PATTERN))
#: Reports that are split before their records are handed on.
REPORTS = 256

STRINGS, NUMBER = pa.list_(pa.string()), pa.int32()
OUTLINE = pa.struct([
    ("section", NUMBER), ("first_pos", NUMBER), ("last_pos", NUMBER), ("header_pos", NUMBER),
    ("columns", STRINGS), ("kind", pa.string()), ("names", STRINGS), ("places", pa.list_(NUMBER)),
])
QUOTE, COMMA, LF, CR, TAB = (ord(c) for c in '",\n\r\t')
_SPECIAL = np.isin(np.arange(256), (QUOTE, COMMA, LF, CR, TAB))
#: A row is a run of consecutive records, from position `start`: a section, or what stands between sections.
SCHEMA = (
    "path string, folder string, landed_at timestamp, start int, records array<array<string>>, section int, first_pos int, "
    "last_pos int, header_pos int, columns array<string>, kind string, names array<string>, places array<int>"
)


def _unquoted(cell: str) -> str:
    if not cell.startswith('"'):
        return cell
    return cell[1 : -1 if len(cell) > 1 and cell.endswith('"') else None].replace('""', '"')


def _cleaned(cell: str) -> str | None:
    if not cell.isprintable():
        cell = cell.replace("\n", "").replace("\r", "").replace("\t", "")
    return None if cell == "NA" else cell


def text_records(text: str) -> list[list[str | None]]:
    """The records of a report text as cleaned cells: unquoted, LF/CR/tab deleted, `NA` as null."""
    records = None
    if _PLAIN.match(text):
        try:
            records = [r or [""] for r in csv.reader(io.StringIO(text, newline="\n"))]
        except csv.Error:  # A cell is longer than the reader allows.
            pass
    if records is None:
        records = [[_unquoted(c) for c in _CELLS.findall(r)] for r in _RECORDS.findall(text)]
    # Few records need cleaning, and a call for each cell would take most of the time.
    return [r if "NA" not in r and "".join(r).isprintable() else [_cleaned(c) for c in r] for r in records]


@dataclass
class Records:
    """The records of some texts: text `i` owns the records from `texts[i]` up to `texts[i + 1]`, and record `r` the
    cells from `bounds[r]` up to `bounds[r + 1]`."""

    cells: pa.Array
    bounds: np.ndarray
    texts: np.ndarray


def listed_records(texts: list[str]) -> Records:
    """The records of any texts, split one by one."""
    split = [text_records(t) for t in texts]
    records = [r for text in split for r in text]
    ends = lambda parts: np.cumsum([0, *map(len, parts)])
    return Records(pa.array([c for r in records for c in r], pa.string()), ends(records), ends(split))


def plain_records(texts: pa.Array) -> tuple[np.ndarray, Records]:
    """The same records, for texts in which quotes enclose whole cells, cut from their bytes at once.

    Also tells which texts are not of this kind; their records here are wrong.
    """
    closed = pc.binary_join_element_wise(texts.cast(pa.large_string()), *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
    bounds = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset : closed.offset + len(closed) + 1]
    data = np.frombuffer(closed.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    # Only the bytes that can matter are looked at, in order; `last` is the added line break of each text.
    at = np.flatnonzero(_SPECIAL[data])
    byte = data[at]
    last = np.searchsorted(at, bounds[1:] - bounds[0] - 1)

    quote = byte == QUOTE
    quotes = np.cumsum(quote)
    outside = (quotes - np.repeat(np.append(0, quotes[last[:-1]]), np.diff(last, prepend=-1))) & 1 == 0
    line = outside & (byte == LF)
    line[last] = False
    next_to = np.append(np.diff(at) == 1, False)
    followed = lambda what: next_to & np.append(what[1:], False)
    preceded = lambda what: np.append(False, (next_to & what)[:-1])
    broken = followed((byte == CR) & followed(line))
    line[last] = True
    ends = line | (outside & (byte == COMMA))
    # A quote either opens a cell or follows another quote, and either closes a cell or is followed by another one.
    doubled = followed(quote)
    opens = preceded(ends | quote) | (at == 0)
    stray = quote & ~np.where(outside, followed(ends) | broken | doubled, opens)
    odd = ~outside[last] | (np.add.reduceat(stray, np.append(0, last[:-1] + 1), dtype=np.int64) > 0)

    left_out = ~np.where(outside, quote & doubled, byte == COMMA)
    kept = np.ones(len(data), bool)
    kept[at[left_out]] = False
    value = data[kept]
    # No record follows a final line break, and an empty text has none.
    nothing = last[preceded(line)[last] | (at[last] == 0)]
    ends[nothing] = line[nothing] = False
    stops = np.flatnonzero(ends)
    size = np.append(0, at[stops] + 1 - np.cumsum(left_out)[stops])
    null = np.diff(size) == 2
    start = size[:-1][null]
    null[null] = (value[start] == ord("N")) & (value[start + 1] == ord("A"))
    valid = pa.py_buffer(np.packbits(~null, bitorder="little"))
    cells = pa.StringArray.from_buffers(len(stops), pa.py_buffer(size.astype(np.int32)), pa.py_buffer(value), valid)
    return odd, Records(cells, np.append(0, np.flatnonzero(line[stops]) + 1), np.append(0, np.cumsum(line)[last]))


def outlines(records: Records, known: np.ndarray, named: Callable[[int, tuple, tuple], tuple]) -> list[tuple]:
    """The sections of all texts, in order: the text, and the fields of `OUTLINE`.

    Records between runs of delimiter records form a section, unless all their cells are null. The column-name (header)
    record is the first that `known` marks. `named` gives the kind, names and places of the columns of a text's section,
    from the cells of the header and from whether each of them has the empty string in the whole body.
    """
    cells, bounds = records.cells, records.bounds
    width = np.diff(bounds)
    ruled = pc.match_substring(cells.take(pa.array(bounds[:-1])), "==").fill_null(False).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(records.texts) - 1), np.diff(records.texts))
    starts = np.flatnonzero(~ruled & (np.concatenate(([True], ruled[:-1])) | np.concatenate(([True], text[1:] != text[:-1])))) if len(text) else text
    breaks = np.append(np.flatnonzero(ruled | np.concatenate(([True], text[1:] != text[:-1]))) if len(text) else text, len(text))
    stops = breaks[np.searchsorted(breaks, starts, "right")]
    filled = np.concatenate(([0], np.cumsum(cells.is_valid().to_numpy(zero_copy_only=False))))
    some = filled[bounds[stops]] > filled[bounds[starts]]
    starts, stops = starts[some], stops[some]
    marks = np.append(np.flatnonzero(known), len(text))
    header = marks[np.searchsorted(marks, starts)]
    headed = header < stops

    # How often each column of a section is the empty string in its body.
    columns = np.where(headed, width[np.minimum(header, len(text) - 1)] if len(text) else 0, 0)
    base = np.concatenate(([0], np.cumsum(columns)))
    section = np.full(len(text), -1)
    body = np.where(headed, stops - header - 1, 0)
    inside = np.repeat(np.where(headed, header + 1, 0) - np.cumsum(body) + body, body) + np.arange(body.sum())
    section[inside] = np.repeat(np.arange(len(starts)), body)
    empty = np.flatnonzero(pc.equal(pc.binary_length(cells), 0).fill_null(False).to_numpy(zero_copy_only=False))
    record = np.repeat(np.arange(len(width)), width)[empty]
    place, owner = empty - bounds[record], section[record]
    counted = (owner >= 0) & (place < columns[owner]) if len(starts) else np.zeros(len(empty), bool)
    blank = np.bincount(base[owner[counted]] + place[counted], minlength=base[-1]) == np.repeat(body, columns)

    of = text[starts]
    number = np.arange(len(starts)) - np.searchsorted(of, of) + 1
    first = records.texts[of]
    headers = pa.array(np.repeat(bounds[header[headed]] - base[:-1][headed], columns[headed]) + np.arange(base[-1]))
    names, blank = cells.take(headers).to_pylist(), blank.tolist()
    found = []
    rows = zip(*(c.tolist() for c in (of, number, starts - first, stops - first - 1, header - first, headed, base[:-1], base[1:])))
    for i, n, start, end, head, has_head, a, b in rows:
        if has_head:
            columns_of = tuple(names[a:b])
            found.append((i, n, start, end, head, columns_of, *named(i, columns_of, tuple(blank[a:b]))))
        else:
            found.append((i, n, start, end, None, None, None, None, None))
    return found


def splitter(layouts: dict[str, dict[str, list[str]]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for `mapInArrow` from (path, folder, landed_at, body) to the runs of records of each report, as in `SCHEMA`.

    `layouts` has the column names of each kind of section that a folder's reports may contain. A section's kind is the
    layout that shares most distinct names with its column-name record; earlier ones win ties. A section's `names` are those
    of the columns that its rows have, and `places` the positions of their cells: empty names are left out, and so are
    columns that are the empty string in the whole body. A repeated name keeps its first position.
    """
    known = {folder: pa.array(sorted({n for names in kinds.values() for n in names}), pa.string()) for folder, kinds in layouts.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(10_000)
        def named(folder: str, columns: tuple, blank: tuple) -> tuple:
            kind = max(layouts[folder], key=lambda kind: len({*columns} & {*layouts[folder][kind]} - {"", None}))
            names = {}
            for j, name in enumerate(columns):
                if name and name not in names and not blank[j]:
                    names[name] = j
            return kind, list(names), list(names.values())

        for batch in batches:
            for at in range(0, batch.num_rows, REPORTS):
                part = batch.slice(at, REPORTS)
                texts = part["body"].fill_null("")
                odd, records = plain_records(texts)
                yield runs(part, records, named, ~odd)
                if odd.any():
                    part, texts = part.filter(pa.array(odd)), texts.filter(pa.array(odd))
                    yield runs(part, listed_records(texts.to_pylist()), named, odd[odd])

    def runs(batch: pa.RecordBatch, records: Records, named: Callable[[str, tuple, tuple], tuple], wanted: np.ndarray) -> pa.RecordBatch:
        folders = batch["folder"].to_pylist()
        first = records.cells.take(pa.array(records.bounds[:-1]))
        marked = np.zeros(len(first), bool)
        for name in {*folders} & {*known}:
            own = np.repeat([f == name for f in folders], np.diff(records.texts))
            marked |= own & pc.is_in(first, known[name]).to_numpy(zero_copy_only=False)
        sections = outlines(records, marked, lambda i, columns, blank: named(folders[i], columns, blank))

        # Sections, and what stands before, between and after them, are runs of records that follow each other.
        starts = records.texts[[s[0] for s in sections]] + [s[2] for s in sections] if sections else np.zeros(0, np.int64)
        stops = records.texts[[s[0] for s in sections]] + [s[3] + 1 for s in sections] if sections else starts
        edges = np.unique(np.concatenate((records.texts, starts, stops)))
        begin = edges[:-1]
        of = np.searchsorted(records.texts, begin, "right") - 1
        own = np.searchsorted(starts, begin)
        is_own = np.append(starts, -1)[own] == begin
        rows = pa.ListArray.from_arrays(pa.array(records.bounds, NUMBER), records.cells)
        data = [batch[c].take(pa.array(of)) for c in ("path", "folder", "landed_at")]
        data += [pa.array(begin - records.texts[of], NUMBER), pa.ListArray.from_arrays(pa.array(edges, NUMBER), rows)]
        columns = [pa.array(c, f.type) for c, f in zip([*zip(*sections)][1:], OUTLINE)] or [pa.array([], f.type) for f in OUTLINE]
        data += [c.take(pa.array(own, NUMBER, mask=~is_own)) for c in columns]
        out = pa.RecordBatch.from_arrays(data, ["path", "folder", "landed_at", "start", "records", *(f.name for f in OUTLINE)])
        return out if wanted.all() else out.filter(pa.array(wanted[of]))

    return run
