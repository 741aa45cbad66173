"""Write pages as WARC records and read archives back, with segmented records put together again.

Payloads travel as chunked HTTP responses. A record longer than the segment size is continued in further records that
name the first one and count up; they may lie in any file. Of equal payloads, one is stored and the others refer to it.

Archives are read by Spark's binary-file source, a file at a time, and continuation records are grouped by the record
they continue, ordered by their number, and checked against the total length before the chunks are decoded.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Stages

#: Bytes of a record's content before it is continued in another record, and of one transfer chunk.
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
#: Compressed bytes that are read at once.
READ_BYTES = 16 << 10
#: Records in a file; with the segment size, this bounds what reading a file needs.
FILE_RECORDS = 2000
_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_DATE = "2024-01-01T00:00:00Z"
_PARSED = "id string, kind string, refers_to string, number int, origin string, total long, content binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunk(payload: bytes) -> bytes:
    """Frame a payload for chunked transfer."""
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunk(body: bytes) -> bytes:
    """Decode chunked transfer framing; chunk extensions and trailers are skipped. Truncated framing raises ValueError."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is cut short")
        out.append(body[end + 2 : at])
        at += 2


def _record(fields: dict[str, object], content: bytes) -> bytes:
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(content)}", "", ""]).encode() + content


def page_records(page_id: int, url: str | None, html: str | None, refers_to: int | None) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response and its continuations."""
    name, payload = f"<urn:page:{page_id}>", (html or "").encode()
    common = {"WARC-Date": _DATE, "WARC-Target-URI": url}
    digest = {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": name, **common, **digest, "WARC-Refers-To": f"<urn:page:{refers_to}>"}, _HEAD)
        return
    content = _HEAD + chunk(payload)
    count = -(-len(content) // SEGMENT_BYTES)
    for i in range(count):
        part = content[i * SEGMENT_BYTES : (i + 1) * SEGMENT_BYTES]
        number = {"WARC-Segment-Number": i + 1} if count > 1 else {}
        if not i:
            yield _record({"WARC-Type": "response", "WARC-Record-ID": name, **common, **digest, **number}, part)
        else:
            total = {"WARC-Segment-Total-Length": len(content)} if i == count - 1 else {}
            origin = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{i + 1}>", "WARC-Segment-Origin-ID": name}
            yield _record({**origin, **common, **number, **total}, part)


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page to compressed WARC files in a new `folder`.

    Of pages with equal payloads (null counts as empty), the one with the largest id is stored and the others become
    revisits of it. Ids must be integers, unique and not null. Other columns are ignored.
    """
    p = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    prints = p.select("id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("print"))
    stored = prints.groupBy("print").agg(F.max("id").alias("stored"), F.count("*").alias("copies")).filter("copies > 1")
    revisits = prints.join(stored, "print").filter("id <> stored").select("id", "stored")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                rows = zip(*(c.to_pylist() for c in batch.slice(start, 100).columns), strict=True)
                records = [record for row in rows for record in page_records(*row)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    records = p.join(revisits, "id", "left").select("id", "url", "html", "stored").mapInArrow(run, "record binary")
    # The text writer puts the bytes down as they are; records end in two line breaks.
    writer = records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def _members(data: memoryview) -> Iterator[bytes]:
    """The content of consecutive gzip members, of which a file may have one for each record."""
    at = 0
    while at < len(data):
        stream = zlib.decompressobj(31)
        while not stream.eof and at < len(data):
            part = data[at : at + READ_BYTES]
            yield stream.decompress(part)
            at += len(part) - len(stream.unused_data)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with lower-case names, and content of each record of a WARC file, plain or compressed."""
    if data[:2] == b"\x1f\x8b":
        data = b"".join(_members(memoryview(data)))
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : at]


def read_records(spark: SparkSession, folder: str, segmented: bool) -> DataFrame:
    """The records of all files in `folder`: those in several segments, or all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for f, content in parse_records(data.as_buffer().to_pybytes()):
                    number = f.get("warc-segment-number")
                    if (number is not None) == segmented and f["warc-type"] in ("response", "revisit", "continuation"):
                        total = f.get("warc-segment-total-length")
                        rows.append((
                            f["warc-record-id"], f["warc-type"], f.get("warc-refers-to"), number and int(number),
                            f.get("warc-segment-origin-id", f["warc-record-id"]), total and int(total), content,
                        ))
                types = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.string(), pa.int64(), pa.binary()]
                columns = list(zip(*rows, strict=True)) or [()] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[x.split()[0] for x in _PARSED.split(", ")])

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, _PARSED)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and revisits with their payloads: (record_id, kind, refers_to, complete, payload, payload_digest).

    `complete` is false, and the payload null, where a segment is missing, the total length differs or the framing is
    cut short. Repeated segments count once. A revisit has no payload of its own.
    """
    parts = read_records(spark, folder, True).groupBy("origin").agg(
        F.array_sort(F.collect_set(F.struct("number", "content"))).alias("parts"), F.max("total").alias("total")
    )
    numbers = F.col("parts.number")
    joined = F.when(
        (numbers == F.sequence(F.lit(1), F.greatest(F.size("parts"), F.lit(1)))) & F.col("total").isNotNull(),
        F.aggregate("parts.content", F.lit(b""), lambda a, b: F.concat(a, b)),
    )
    joined = F.when(F.length(joined) == F.col("total"), joined)
    whole = read_records(spark, folder, False).select("id", "kind", "refers_to", "content")
    records = whole.union(parts.select("origin", F.lit("response"), F.lit(None).cast("string"), joined))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                payloads = []
                for kind, content in zip(part.column(1).to_pylist(), part.column(3).to_pylist(), strict=True):
                    payload = None
                    if kind == "response" and content is not None:
                        head, _, body = content.partition(b"\r\n\r\n")
                        try:
                            payload = unchunk(body) if re.search(rb"(?i)\ntransfer-encoding:\s*chunked", head) else body
                        except ValueError:
                            pass
                    payloads.append(payload)
                complete = [k == "revisit" or p is not None for k, p in zip(part.column(1).to_pylist(), payloads, strict=True)]
                digests = [None if p is None else payload_digest(p) for p in payloads]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(complete), pa.array(payloads, pa.binary()), pa.array(digests, pa.string())],
                    names=["record_id", "kind", "refers_to", "complete", "payload", "payload_digest"],
                )

    return records.mapInArrow(run, "record_id string, kind string, refers_to string, complete boolean, payload binary, payload_digest string")


def archive_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per page of an archive: page_id, payload_bytes, payload_digest, record_type, refers_to (stored page of a revisit)."""
    number = r"urn:page:(-?\d+)"
    records = Stages(spark, "archive-digests").write(read_archive(spark, folder).select(
        F.regexp_extract("record_id", number, 1).cast("long").alias("page_id"), F.octet_length("payload").cast("long").alias("own_bytes"),
        F.col("payload_digest").alias("own_digest"), F.col("kind").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), F.regexp_extract("refers_to", number, 1)).cast("long").alias("refers_to"),
    ))
    stored = records.filter("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("stored_bytes"), F.col("own_digest").alias("stored_digest")
    )
    # Only revisits take part in the join, and only the few pages that they refer to.
    revisits = records.filter("record_type = 'revisit'")
    stored = stored.join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
    named = revisits.join(stored, "refers_to", "left").select(
        "page_id", F.coalesce("own_bytes", "stored_bytes").alias("own_bytes"), F.coalesce("own_digest", "stored_digest").alias("own_digest"),
        "record_type", "refers_to",
    )
    whole = records.filter("record_type <> 'revisit'").select(*named.columns).union(named)
    return whole.select("page_id", F.col("own_bytes").alias("payload_bytes"), F.col("own_digest").alias("payload_digest"), "record_type", "refers_to")
