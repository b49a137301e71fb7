"""Web archives: pages written as WARC records in chunks, and read back as a chunk table.

A payload longer than a chunk becomes a segmented record, as WARC 1.1 has it: a first record
and continuation records with segment numbers. Each chunk is one row on its way to the file
and back, so no task needs room for a whole record besides the cell that it came in. A
payload that occurs on several pages is stored once; the others refer to that record.

The reader goes through the files in order and keeps a running SHA-256 digest, which every
chunk row carries. The last row of a record holds the digest of its whole payload.

Defined results: a null payload counts as empty. Payloads under 100 bytes are always stored.
Of rows that repeat a page_id and payload, all are responses if that page_id is the
least. Pages without page_id refer to the least page_id with their payload, if there is one.
"""

from __future__ import annotations

import datetime
import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.text import stored
from millwright.sources.storage import scratch_dir
from millwright.sources.tables import read_raw

CHUNK_BYTES = 1 << 20
LEAST_SHARED_BYTES = 100
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "page_id long, chunk int, last boolean, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, data binary"
)


def with_digest(pages: DataFrame) -> DataFrame:
    """page_id, url, payload (bytes), size, digest, and refers_to for payloads stored elsewhere."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    shared = rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
    first = shared.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Stored, so that Spark knows its size; payloads are only shuffled if it is large.
    marked = rows.join(stored(first, "shared-payloads"), "digest", "left")
    other = ~F.col("page_id").eqNullSafe(F.col("first"))
    return marked.withColumn("refers_to", F.when(other, F.col("first"))).drop("first")


def _fields(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write `pages` (page_id, url, html) as gzipped WARC files in the folder `path`."""
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_digest(pages)
    body = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    slices = F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length("body") / CHUNK_BYTES).cast("int") - 1, F.lit(0))),
        lambda i: F.substring(F.col("body"), i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)),
    )
    chunks = (
        rows.withColumn("body", body)
        .drop("payload")
        .withColumn("slices", slices)
        .withColumn("chunks", F.size("slices"))
        .select("page_id", "url", "size", "digest", "refers_to", "chunks", F.posexplode("slices").alias("at", "data"))
    )
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    start, segmented, last = F.col("at") == 0, F.col("chunks") > 1, F.col("at") + 1 == F.col("chunks")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(F.when(start, http.cast("binary")).otherwise(F.lit(b"")), F.col("data"))
    kind = F.when(~start, "continuation").when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    record = F.concat(F.lit("<urn:page:"), page, F.lit(">"))
    header = _fields(
        ("WARC-Type", kind),
        ("WARC-Record-ID", F.when(start, record).otherwise(F.concat(F.lit("<urn:page:"), page, F.lit(":"), F.col("at").cast("string"), F.lit(">")))),
        ("WARC-Date", F.lit(now)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        ("WARC-Payload-Digest", F.when(start, F.concat(F.lit("sha256:"), F.col("digest")))),
        ("WARC-Profile", F.when(start & F.col("refers_to").isNotNull(), F.lit(PROFILE))),
        ("WARC-Refers-To", F.when(start, F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")))),
        ("WARC-Segment-Number", F.when(segmented, (F.col("at") + 1).cast("string"))),
        ("WARC-Segment-Origin-ID", F.when(~start, record)),
        ("WARC-Segment-Total-Length", F.when(segmented & last, (F.octet_length(http) + F.col("size")).cast("string"))),
        ("Content-Type", F.when(start, F.lit("application/http; msgtype=response"))),
        ("Content-Length", F.octet_length("block").cast("string")),
    )
    whole = F.concat(header.cast("binary"), F.lit(END), F.col("block")).cast("string")
    lines = chunks.withColumn("block", block).select(whole.alias("value"))
    lines.write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


class _Stream:
    """The bytes of archive files, of which Spark hands over the pieces between blank lines."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held = pieces, b""

    def header(self) -> dict[str, str] | None:
        """The fields of the next record, or None at the end."""
        head = b""
        while not head:  # a file that ends in part of a blank line gives one blank line too many
            while END not in self.held:
                piece = next(self.pieces, None)
                if piece is None:
                    return None
                self.held += piece + END
            head, _, self.held = self.held.partition(END)
        lines = head.decode("utf-8", "replace").split("\r\n")
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}

    def take(self, size: int) -> Iterator[bytes]:
        """The next `size` bytes in parts."""
        while size > 0:
            if not self.held:
                self.held = next(self.pieces) + END
            part, self.held = self.held[:size], self.held[size:]
            size -= len(part)
            yield part


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _chunk_rows(pieces: Iterator[bytes], with_data: bool) -> Iterator[tuple]:
    stream = _Stream(pieces)
    sha, page, size, due = hashlib.sha256(), None, 0, 0
    while (head := stream.header()) is not None:
        data = b"".join(stream.take(int(head["content-length"])))
        b"".join(stream.take(len(END)))
        kind, number = head["warc-type"], int(head.get("warc-segment-number", 1)) - 1
        if kind != "continuation":
            http, _, data = data.partition(END)
            due = int(http.rpartition(b"Content-Length:")[2])
            sha, page, size = hashlib.sha256(), _page(head["warc-record-id"]), 0
        if kind == "revisit":
            digest = head["warc-payload-digest"].removeprefix("sha256:")
            yield page, 0, True, kind, _page(head["warc-refers-to"]), due, digest, b""
            continue
        sha.update(data)
        size += len(data)
        yield page, number, size == due, "response", None, size, sha.hexdigest(), data if with_data else None


def read_archives(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """The chunk table of archives that `write_archives` made.

    One row for each chunk, with page_id, chunk (from 0), last, record_type, refers_to, the
    bytes and the digest of the payload up to and including this chunk, and the data. A
    gzipped file is read by one task from start to end, which keeps its records in order.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("chunk", pa.int32()), ("last", pa.bool_()), ("record_type", pa.string()),
        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("data", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (p.as_py() for batch in batches for p in batch.column(0))
        rows, held = [], 0
        for row in _chunk_rows(pieces, with_data):
            rows.append(row)
            held += len(row[-1] or b"") + 200
            if held > 16 * CHUNK_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    pieces = spark.read.option("lineSep", END.decode()).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(run, CHUNKS)


def run_archive_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive the pages under `root` and describe each record as read back from the files."""
    path = out or os.path.join(scratch_dir(spark, "archives"), "warc")
    write_archives(read_raw(spark, root, "pages"), path)
    rows = read_archives(spark, path, with_data=False).where("last")
    return rows.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
