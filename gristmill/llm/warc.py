"""Write web pages as WARC archives and read the archives back.

An archive is a row of gzip members, one for each record, so a reader can start
at any record and a damaged one costs only itself. Writing tasks put archives
into the shared folder under names of their own; only archives whose names a
finished task returned are read, so a repeated or lost task leaves no doubles.
The reader takes an archive in small blocks: it unpacks one member at a time,
cuts header and block by Content-Length and checks the payload's digest.

Pages with the same payload of at least ``min_bytes`` are stored once, under
the smallest page id; the others become revisit records that refer to it. If
rows repeat that smallest id, each of them is a full record. A null html is an
empty payload, a null url gives no target header, and pages without an id never
stand for others. An empty table gives no archives and an empty result. Only
``page_id``, ``url`` and ``html`` are read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.columns import by_slot, join_dealt, read_table, stored
from gristmill.session import scratch_path, ship_package

ARCHIVE_BYTES = 256 << 20
BLOCK = 1 << 18
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
           refers_to: int | None) -> bytes:
    """One record as a gzip member of its own. A revisit has no payload but names that of the page it refers to."""
    block = HTTP_HEAD + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_page_uri(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
            f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {size}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_page_uri(refers_to)}", f"WARC-Profile: {REVISIT}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one after the other."""
    data = b""
    while data or (data := stream.read(BLOCK)):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data and not (data := stream.read(BLOCK)):
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
        yield b"".join(parts)


def parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record; fails if its length or digest is not as stated."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError("the record's length is not as stated")
    payload = rest[:length].partition(b"\r\n\r\n")[2]
    if fields["WARC-Type"] == "response" and \
            fields["WARC-Payload-Digest"] != f"sha256:{hashlib.sha256(payload).hexdigest()}":
        raise ValueError("the payload's digest is not as stated")
    return fields, payload


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100) -> DataFrame:
    """Write all pages below ``folder``, which every executor can reach; returns a stored table of the archives."""
    html = F.coalesce("html", F.lit(""))
    known = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"),
                         F.octet_length(html).cast("long").alias("size"))
    shared = stored(known.where(F.col("size") >= min_bytes).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                    .where((F.col("n") > 1) & F.col("first").isNotNull()), "shared-payloads")
    # Only ids and digests meet the digests that many pages share; html moves by page, and only where it may be a copy.
    maybe, clear = by_slot(known, shared, "digest")
    copies = join_dealt(maybe.select("page_id", "digest").distinct(), shared, "digest",
                        shared.agg(F.sum("n")).first()[0] or 1)
    copies = stored(copies.where(~F.col("first").eqNullSafe(F.col("page_id"))).select(
        F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), F.col("first").alias("refers_to")), "copies")
    same = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    rows = maybe.join(copies, same, "left").drop("_id", "_digest").unionByName(clear, allowMissingColumns=True).select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "size", "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, count = None, None, 0
        done = lambda: pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})
        for batch in batches:
            for page_id, url, text, size, digest, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record(page_id, url, (text or "").encode(), size, digest, refers_to))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield done()
        if out is not None:
            out.close()
            yield done()

    ship_package(pages.sparkSession)
    return stored(rows.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives, read in order, each archive by one task."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "html"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for fields, payload in map(parse, members(stream)):
                        response = fields["WARC-Type"] == "response"
                        rows.append((_page_id(fields["WARC-Record-ID"]), int(fields["WARC-Payload-Length"]),
                                     fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"],
                                     _page_id(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"),
                                     payload.decode() if response else None))
                        held += len(payload)
                        if held > 1 << 23 or len(rows) >= 5000:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    ship_package(archives.sparkSession)
    n = max(1, archives.count())
    return (archives.select("archive").repartition(min(n, 10_000), "archive")
            .mapInArrow(read, RECORDS + ", url string, html string"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each record without its html."""
    folder = scratch_path(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    archives = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(archives, folder).drop("url", "html")
