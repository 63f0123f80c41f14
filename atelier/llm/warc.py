"""WARC archives of web pages: a writer, and a sequential reader that works on any WARC file.

Each record is one gzip member, so a reader can start at any record. The reader decompresses
member by member in small steps, takes the record's length from its Content-Length, and checks the
digests. Pages whose payload was stored before are written as revisits that refer to the first one.

Archives have the format of ``.warc.gz`` files and lie in any file system that Spark can write to.
"""

import gzip
import re
import zlib
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.batches import read_table, record_batch
from atelier.session import scratch_root

LEAST_REVISIT_BYTES = 100
ARCHIVE_BYTES = 32_000_000       # an archive is closed after the record that passes this size
DATE = "2024-01-01T00:00:00Z"
_STEP = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8_000_000


_EMPTY = gzip.compress(b"", mtime=0)


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record, uncompressed; a revisit keeps the HTTP headers but no payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
            ("WARC-Date", date), ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", "%20", url) if url is not None else None),
            ("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Block-Digest", f"sha256:{sha256(block).hexdigest()}"),
            ("WARC-Profile", _PROFILE if revisit else None), ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _members(date: str):
    """Turns page rows into gzip members numbered by the archive they belong to."""
    schema = pa.schema([("archive", pa.int32()), ("member", pa.binary())])

    def write(batches):
        archive = size = 0
        for batch in batches:
            out, held = {"archive": [], "member": []}, 0
            for row in zip(*(batch.column(n) for n in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                page_id, url, payload, digest, refers_to = (x.as_py() for x in row)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(_record(page_id, url, payload, digest, refers_to, date)) + packer.flush()
                # The text writer ends each value with a zero byte, which has to be the last one of a member: the top
                # byte of its length. After members of 16 MB and more comes an empty one, whose length is zero.
                if member[-1]:
                    member += _EMPTY
                out["archive"].append(archive)
                out["member"].append(member[:-1])
                size, held = size + len(member), held + len(member)
                if size > ARCHIVE_BYTES:
                    archive, size = archive + 1, 0
                if held > _BATCH_BYTES:
                    yield record_batch(out, schema)
                    out, held = {"archive": [], "member": []}, 0
            yield record_batch(out, schema)
    return write


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``: which page holds each payload first.

    ``refers_to`` is the smallest page_id with an equal payload of at least 100 bytes, null for that
    page itself and for smaller payloads. A null html is an empty payload. Rows that repeat the smallest
    id are all stored; a null id comes after all others.
    """
    pages = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                          F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
             .withColumn("digest", F.sha2("payload", 256)))
    # Only payloads that occur more than once are joined back; a page needs no join to be the first.
    repeated = (pages.filter(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                .filter("n > 1 and first_id is not null").select("digest", "first_id"))
    return (pages.join(repeated, "digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))
            .select("page_id", "url", "payload", "digest", "refers_to"))


def write_warc(pages: DataFrame, path: str, date: str = DATE) -> None:
    """Writes ``page_id, url, html`` rows as WARC archives below the new folder ``path``."""
    (with_revisits(pages).mapInArrow(_members(date), "archive int, member binary")
     .select("archive", F.col("member").cast("string").alias("value"))
     .write.partitionBy("archive").option("lineSep", "\0").text(path))


def _headers(raw: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in raw.decode("utf-8", "replace").split("\r\n")[1:])}


def records(archive: bytes):
    """``(headers, block)`` of each record of one archive, reading a gzip member at a time.

    The block is cut by Content-Length. Raises ``ValueError`` for a truncated member, a block shorter
    than announced, or a wrong block digest.
    """
    view, at = memoryview(archive), 0
    while at < len(view):
        if view[at] == 0:      # padding between members
            at += 1
            continue
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            step = view[at:at + _STEP]
            parts.append(unpacker.decompress(step))
            at += len(step)
        at -= len(unpacker.unused_data)
        data = b"".join(parts)
        if not data:           # an empty member holds no record
            continue
        head, found, rest = data.partition(b"\r\n\r\n")
        if not found or not head.startswith(b"WARC/"):
            raise ValueError("a gzip member does not hold a WARC record")
        headers = _headers(head)
        length = int(headers["content-length"])
        block = rest[:length]
        if len(block) < length:
            raise ValueError("a record is shorter than its Content-Length")
        kind, _, digest = headers.get("warc-block-digest", "").partition(":")
        if kind == "sha256" and sha256(block).hexdigest() != digest:
            raise ValueError(f"wrong block digest in {headers.get('warc-record-id')}")
        yield headers, block


_READ = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                   ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _read(batches):
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for headers, block in records(content.as_buffer()):
                http, _, payload = block.partition(b"\r\n\r\n")
                kind = headers.get("warc-type")
                digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
                if kind == "response" and digest and sha256(payload).hexdigest() != digest:
                    raise ValueError(f"wrong payload digest in {headers.get('warc-record-id')}")
                announced = _headers(http).get("content-length", "")
                size = int(announced) if kind == "revisit" and announced.isdigit() else len(payload)
                rows.append((headers.get("warc-record-id"), kind, headers.get("warc-target-uri"), headers.get("warc-refers-to"),
                             size, digest, payload if kind == "response" else None))
                held += len(payload)
                if held > _BATCH_BYTES:
                    yield record_batch(dict(zip(_READ.names, zip(*rows, strict=True), strict=True)), _READ)
                    rows, held = [], 0
            if rows:
                yield record_batch(dict(zip(_READ.names, zip(*rows, strict=True), strict=True)), _READ)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, checked: ids, type, url, size, digest and payload.

    A revisit has a null payload, with the size and digest of the full one. An archive is read by one
    task and must fit in its memory, at most 2 GB.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
            .mapInArrow(_read, "record_id string, record_type string, url string, refers_to string, "
                               "payload_bytes long, payload_digest string, payload binary"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to WARC archives in the shared scratch folder and lists what they hold."""
    path = scratch_root(spark, "warc")
    write_warc(read_table(spark, root, "pages"), path)
    number = lambda name: F.expr(f"try_cast(regexp_extract({name}, '(-?[0-9]+)>', 1) as bigint)")
    return read_warc(spark, path).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                         "record_type", number("refers_to").alias("refers_to"))
