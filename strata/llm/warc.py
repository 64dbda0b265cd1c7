"""WARC archives of web pages, written and read by Spark.

Each page becomes one record in a gzip member of its own, so an archive can be
read from any record on. Of pages with the same payload one is stored and the
others refer to it. Spark's own file writer commits the archives, which keeps
them whole when tasks fail or run twice, on any file system Spark can reach.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import shared_dir, table_path

#: Compressed bytes that are handed to the file writer at once, and how many such pieces an archive may hold.
PIECE_BYTES, PIECES = 4 << 20, 8
#: A gzip member without content. It stands between two pieces, where the file writer wants a separator.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff" "0300" "0000000000000000")
#: Payloads below this size are always stored.
LEAST_REVISIT = 100


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """A gzip member with one record; without a payload it is a revisit record."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        head.append(f"WARC-Target-URI: {target}")
    if payload is None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    block += payload or b""
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(archive: bytes, step: int = 1 << 16) -> Iterator[bytes]:
    """Content of each gzip member that has any, decompressed piece by piece."""
    view, at = memoryview(archive), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            piece = view[at:at + step]
            if not len(piece):
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        if content := b"".join(parts):
            yield content


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """(headers with lower-case names, block) of a record; raises if its length doesn't fit its header."""
    head, _, rest = content.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("no WARC record")
    headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    size = int(headers["content-length"])
    if rest[size:] != b"\r\n\r\n":
        raise ValueError("the record's length doesn't fit its header")
    return headers, rest[:size]


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each page to gzipped WARC files below ``path``, which must not exist yet.

    ``pages`` has the columns page_id, url and html; the payload is the html in
    UTF-8, empty if null. Of equal payloads of at least 100 bytes, that with the
    smallest page_id is stored, a null page_id counting as the largest. The
    others become revisit records. Of rows that repeat the smallest page_id one
    is stored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("row", F.monotonically_increasing_id())
    order = F.struct(F.col("page_id").isNull().alias("none"), "page_id", "n", "row")
    first = rows.where(F.length("payload") >= LEAST_REVISIT).select("digest", "page_id", "row").groupBy("digest", "page_id").agg(
        F.count("*").alias("n"), F.min("row").alias("row")).groupBy("digest").agg(
        F.min(order).alias("first"), F.sum("n").alias("copies")).where("copies > 1").select("digest", "first")
    stands = F.col("page_id").eqNullSafe(F.col("first.page_id")) & ((F.col("first.n") == 1) | (F.col("row") == F.col("first.row")))
    rows = rows.join(first, "digest", "left").withColumn("revisit", F.col("first").isNotNull() & ~stands)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["value"])

        held, size = [], 0
        for batch in batches:
            for fields in zip(*(column.to_pylist() for column in batch.columns)):
                held.append(record(*fields, date))
                size += len(held[-1])
                if size >= PIECE_BYTES:
                    yield piece()
                    held, size = [], 0
        if held:
            yield piece()

    packed = rows.select(
        "page_id", "url", F.when(~F.col("revisit"), F.col("payload")).alias("payload"), F.length("payload").alias("size"),
        "digest", F.col("first.page_id").alias("refers_to")).mapInArrow(pack, "value binary")
    packed.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", PIECES).option(
        "encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: (page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload).

    Checks each record's length and the digest of each stored payload, and
    raises if one is damaged. A revisit has no payload; its size and digest are
    those of the payload it stands for.
    """
    def number(urn: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", urn)
        return int(found[1]) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for content in members(archive.as_buffer()):
                    headers, block = parse_record(content)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["warc-payload-digest"].removeprefix("sha256:")
                    stored_ = headers["warc-type"] == "response"
                    if stored_ and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{headers['warc-record-id']}: the payload doesn't fit its digest")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    rows.append((number(headers["warc-record-id"]), headers.get("warc-target-uri"), size, digest, headers["warc-type"],
                                 number(headers.get("warc-refers-to", "")), payload if stored_ else None))
                    if len(rows) == 256:
                        yield table(rows)
                        rows = []
                if rows:
                    yield table(rows)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, (
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    path = f"{shared_dir(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(table_path(root, "pages")), path)
    return read_archives(spark, path).drop("url", "payload")
