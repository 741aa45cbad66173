"""Texts as seekable compressed frames, and the fill-in-the-middle form of texts made from them.

A text is stored as independent zstandard frames, each with the number of characters up to its end. A range of
characters is taken by decompressing only the frames that it cuts; frames that lie whole inside are copied as they are.
Digests and searches stream the frames in order. So no step needs more than one frame of a text in the clear.

Characters are Unicode code points.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

FRAME_CHARS = 1 << 16
FRAMES = "array<struct<end:bigint,data:binary>>"
_ARROW_FRAMES = pa.list_(pa.struct([("end", pa.int64()), ("data", pa.binary())]))

#: What comes before the prefix, the suffix and the middle of a rearranged text.
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: The order of the parts in each form.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Of 100 texts, how many stay plain, and how many of the others start with their suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

Frames = list[dict]


class FrameCodec:
    """Reads and writes the frames of texts; one object serves a whole task."""

    def __init__(self, frame_chars: int = FRAME_CHARS):
        self.frame_chars = frame_chars
        self._packer = zstandard.ZstdCompressor(level=1)
        self._opener = zstandard.ZstdDecompressor()

    def append(self, frames: Frames, text: str) -> None:
        """Add a text to the end."""
        at = frames[-1]["end"] if frames else 0
        for start in range(0, len(text), self.frame_chars):
            part = text[start : start + self.frame_chars]
            at += len(part)
            frames.append({"end": at, "data": self._packer.compress(part.encode())})

    def append_range(self, frames: Frames, source: Frames, start: int, stop: int) -> None:
        """Add the characters `start` to `stop` of another text; its frames that lie inside stay compressed."""
        first = 0
        for frame in source:
            last = frame["end"]
            if start <= first and last <= stop:
                frames.append({"end": (frames[-1]["end"] if frames else 0) + last - first, "data": frame["data"]})
            elif first < stop and start < last:
                self.append(frames, self._read(frame)[max(start - first, 0) : stop - first])
            first = last

    def _read(self, frame: dict) -> str:
        return self._opener.decompress(frame["data"]).decode()

    def parts(self, frames: Frames) -> Iterator[str]:
        """The text, frame by frame."""
        return map(self._read, frames)

    def digest(self, frames: Frames) -> str:
        """SHA-256 of the whole text in UTF-8."""
        digest = hashlib.sha256()
        for frame in frames:
            digest.update(self._opener.decompress(frame["data"]))
        return digest.hexdigest()

    def places(self, frames: Frames, markers: tuple[str, ...]) -> list[int]:
        """Where each marker first stands; a marker may lie across frames."""
        found, before, tail = dict.fromkeys(markers), 0, ""
        for part in self.parts(frames):
            window = tail + part
            for marker, place in found.items():
                if place is None and (at := window.find(marker)) >= 0:
                    found[marker] = before - len(tail) + at
            before += len(part)
            tail = window[-max(map(len, markers)) + 1 :]
        return [found[marker] for marker in markers]

    def restore(self, frames: Frames, form: str) -> Frames:
        """The original text of a rearranged one."""
        if form not in ORDERS:
            return frames
        order = ORDERS[form]
        starts = self.places(frames, order)
        ends = [*starts[1:], frames[-1]["end"]]
        out: Frames = []
        for marker in (PREFIX, MIDDLE, SUFFIX):
            k = order.index(marker)
            self.append_range(out, frames, starts[k] + len(marker), ends[k])
        return out


def _cuts(key: str, chars: int) -> tuple[int, int, str]:
    """Where prefix and middle end, and the form, all decided by the key's SHA-256."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    first, second = sorted((h[0] % (chars + 1), h[1] % (chars + 1)))
    form = "plain" if h[2] % 100 >= 100 - PLAIN_PERCENT else "spm" if h[3] % 100 < SUFFIX_FIRST_PERCENT else "psm"
    return first, second, form


def compress_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frame_chars: int = FRAME_CHARS) -> DataFrame:
    """Store texts as frames: `id_col`, `marked` (the text contains a marker of its own) and `frames`.

    A null or empty text has no frames. Repeated rows are stored as often as they occur; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.greatest(*(F.contains(text, F.lit(m)) for m in MARKERS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = FrameCodec(frame_chars)
        for batch in batches:
            stored = []
            for value in batch["text"]:
                stored.append([])
                codec.append(stored[-1], value.as_py())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["marked"], pa.array(stored, _ARROW_FRAMES)], names=["id", "marked", "frames"])

    rows = docs.select(F.col(id_col).alias("id"), marked.alias("marked"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, marked boolean, frames {FRAMES}").withColumnRenamed("id", id_col)


def fill_in_middle(stored: DataFrame, id_col: str = "doc_id", seed: str = "1") -> DataFrame:
    """Rearrange stored texts so that a model learns to fill in their middle.

    Each text is cut into prefix, middle and suffix at two places that the seed and the id decide, and written with
    markers as prefix, suffix, middle (`psm`) or suffix, prefix, middle (`spm`). Some texts stay as they are (`plain`):
    a tenth by chance, empty ones, and those that contain a marker themselves, which could not be restored.

    Returns `id_col`, `n` (characters), `form`, `prefix_chars` and `middle_chars` (null for plain texts) and `frames`, the
    new text. Rows with equal ids are cut by the same numbers; a null id counts as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = FrameCodec()
        for batch in batches:
            out = []
            for key, marked, frames in zip(batch["key"].to_pylist(), batch["marked"].to_pylist(), batch["frames"], strict=True):
                frames = frames.as_py()
                n = frames[-1]["end"] if frames else 0
                first, second, form = _cuts(key, n)
                if marked or not n or form == "plain":
                    out.append((n, "plain", None, None, frames))
                    continue
                spans = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, n)}
                made: Frames = []
                for marker in ORDERS[form]:
                    codec.append(made, marker)
                    codec.append_range(made, frames, *spans[marker])
                out.append((n, form, first, second - first, made))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), _ARROW_FRAMES]
            columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], names=["id", "n", "form", "prefix_chars", "middle_chars", "frames"])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    rows = stored.select(F.col(id_col).alias("id"), key.alias("key"), "marked", "frames")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, frames {FRAMES}"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


@F.arrow_udf(StringType())
def _digest(frames: pa.Array) -> pa.Array:
    codec = FrameCodec()
    return pa.array([codec.digest(row.as_py()) for row in frames], pa.string())


@F.arrow_udf(StringType())
def _restored_digest(frames: pa.Array, forms: pa.Array) -> pa.Array:
    codec = FrameCodec()
    return pa.array([codec.digest(codec.restore(row.as_py(), form)) for row, form in zip(frames, forms.to_pylist(), strict=True)], pa.string())


@F.arrow_udf(StringType())
def _text(frames: pa.Array) -> pa.Array:
    codec = FrameCodec()
    return pa.array(["".join(codec.parts(row.as_py())) for row in frames], pa.string())


def frames_digest(frames: str = "frames") -> Column:
    """SHA-256 of a stored text in UTF-8, in lowercase hex."""
    return _digest(F.col(frames))


def restored_digest(frames: str = "frames", form: str = "form") -> Column:
    """The same for the original text, rebuilt from a rearranged text and its form alone."""
    return _restored_digest(F.col(frames), F.col(form))


def frames_text(frames: str = "frames") -> Column:
    """A stored text as a string."""
    return _text(F.col(frames))
