"""Web archives: writing pages as WARC records and reading archives of any size in parallel.

A ``.warc.gz`` archive is a row of gzip members, one for each record.  The
reader cuts archives into byte ranges.  The task of a range looks for the first
place that starts a member: the gzip magic, and behind it bytes that inflate to
a WARC header.  From there on each member tells where the next one starts.  A
record belongs to the range in which its member starts, so every record is read
once, wherever ranges are cut.  Damaged bytes are skipped to the next member.

The writer stores a payload that occurs several times once: the record with the
smallest id is the response and the others revisit it.  Archives go to any file
system that pyarrow knows, in a folder that all executors reach.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.session import ship_package
from showroom.sources import store, tables

RANGE_BYTES = 64 << 20
MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
# Shorter payloads are always stored, since a revisit record would not be smaller.
REVISIT_FROM_BYTES = 100
# Bytes of a member that are inflated to see whether it starts a WARC record.
PROBE_BYTES = 4096

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(record_id: int | None, uri: str | None, payload: bytes | None, size: int, digest: str,
            refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has no payload but keeps the HTTP header of the response."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"" if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + " ".join(uri.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", level: int = 5) -> int:
    """Write ``page_id, url, html`` as one archive per partition into ``folder``, and return the number of records.

    Payloads are grouped by digest on ids alone.  The texts are then shuffled
    once, to stand beside the id that their digest refers to; a payload that very
    many pages share is spread by adaptive execution.  An archive is written under
    a name of its own and renamed when it is complete, so a task that is lost and
    run again leaves one whole archive.  A null html is an empty payload.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.encode(F.col("html"), "UTF-8"), F.lit(b""))
    known = pages.select("page_id", "url", payload.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    first = (known.where(F.col("size") >= REVISIT_FROM_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select(F.col("digest").alias("first_digest"), "first_id"))
    records = known.join(first, F.col("digest") == F.col("first_digest"), "left") \
        .withColumn("refers_to", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))) \
        .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                "size", "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        unfinished = posixpath.join(root, f"_{part:06d}-{uuid.uuid4().hex}")
        out, n = None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(unfinished)
                member = zlib.compressobj(level, zlib.DEFLATED, 31)
                out.write(member.compress(_record(row["page_id"], row["url"], row["payload"], row["size"],
                                                  row["digest"], row["refers_to"], date)) + member.flush())
                n += 1
        if out is not None:
            out.close()
            files.move(unfinished, posixpath.join(root, f"part-{part:06d}.warc.gz"))
        yield pa.RecordBatch.from_pydict({"n": [n]}, schema=pa.schema([("n", pa.int64())]))

    return records.mapInArrow(write, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


class _Range:
    """Bytes of an archive from a place on, read as they are needed."""

    def __init__(self, source: pa.NativeFile, start: int) -> None:
        self.source, self.start, self.data = source, start, b""
        source.seek(start)

    def more(self) -> bool:
        got = self.source.read(READ_BYTES)
        self.data += got
        return bool(got)

    def drop(self, n: int) -> None:
        self.data, self.start = self.data[n:], self.start + n


def _starts_record(data: bytes) -> bool:
    """Whether a gzip member starts here and its first bytes are a WARC header."""
    try:
        return zlib.decompressobj(31).decompress(data[:PROBE_BYTES], 64).startswith(b"WARC/")
    except zlib.error:
        return False


def members(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Inflated records whose gzip member starts from ``start`` to before ``end``."""
    here = _Range(source, start)
    while True:
        at = here.data.find(MAGIC)
        while at < 0 or len(here.data) - at < PROBE_BYTES:
            if at < 0 and here.start + len(here.data) - 2 >= end:
                return
            if at < 0:
                here.drop(max(0, len(here.data) - 2))
            if not here.more():
                break
            at = here.data.find(MAGIC)
        if at < 0 or here.start + at >= end:
            return
        here.drop(at)
        if not _starts_record(here.data):
            here.drop(1)
            continue
        member, parts, used = zlib.decompressobj(31), [], 0
        try:
            while True:
                parts.append(member.decompress(here.data[used:]))
                used = len(here.data) - len(member.unused_data)
                if member.eof or not here.more():
                    break
        except zlib.error:
            here.drop(1)
            continue
        if not member.eof:
            here.drop(1)
            continue
        yield b"".join(parts)
        here.drop(used)


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload of a record."""
    def headers(block: bytes) -> dict[str, str]:
        lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in lines}

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = headers(head)
    block = rest[:int(warc.get("content-length") or 0)]
    if not warc.get("content-type", "").startswith("application/http"):
        return warc, {}, block
    http, _, payload = block.partition(b"\r\n\r\n")
    return warc, headers(http), payload


RECORDS = "record_type string, record_id string, refers_to string, uri string, digest string, size long, payload binary"


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the ``.warc.gz`` archives in ``folder``, with the columns of ``RECORDS``.

    ``size`` is the length of the full payload, which a revisit tells but does not hold.
    """
    ship_package(spark)
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
                .select("path", "length"))
    ranges = (archives.where("length > 0")
              .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1,
                                                        F.lit(range_bytes).cast("long")))))
    # A range is a short row with much work behind it.  Spark would merge such rows into few tasks by
    # their size, but leaves a stated number of tasks alone.
    found, total_bytes = ranges.agg(
        F.count(F.lit(1)), F.sum(F.least(F.lit(range_bytes), F.col("length") - F.col("start")))).first()
    tasks = min(found, max(spark.sparkContext.defaultParallelism, -(-(total_bytes or 0) // range_bytes)))
    ranges = ranges.repartition(max(1, tasks))
    schema = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                        ("uri", pa.string()), ("digest", pa.string()), ("size", pa.int64()), ("payload", pa.binary())])

    def rows(path: str, start: int) -> Iterator[tuple]:
        files, name = fs.FileSystem.from_uri(path)
        with files.open_input_file(name) as source:
            for record in members(source, start, start + range_bytes):
                warc, http, payload = parse_record(record)
                size = http.get("content-length", "")
                yield (warc.get("warc-type"), warc.get("warc-record-id"), warc.get("warc-refers-to"),
                       warc.get("warc-target-uri"), warc.get("warc-payload-digest"),
                       int(size) if size.isdigit() else len(payload), payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                for record in rows(row["path"], row["start"]):
                    held.append(record)
                    held_bytes += len(record[-1])
                    if held_bytes >= 16 << 20 or len(held) >= 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)],
                                                         schema=schema)
                        held, held_bytes = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return ranges.select("path", "start").mapInArrow(read, RECORDS)


def archive_catalogue(records: DataFrame) -> DataFrame:
    """What archived pages hold, one row per record; the digest of a response is that of the payload as read."""
    def page(column: str) -> F.Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    response = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("size")).alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.regexp_replace("digest", "^sha256:", ""))
        .alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "uri")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all crawled pages in the shared folder and return the catalogue read back from the archives."""
    archives = store.job_dir(spark, "archives")
    if write_archives(spark.read.parquet(tables.table_path(folder, "pages")), archives) == 0:
        return archive_catalogue(spark.createDataFrame([], RECORDS))
    return archive_catalogue(read_archives(spark, archives))
