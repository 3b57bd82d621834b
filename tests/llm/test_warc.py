import gzip
import hashlib
import os

from pyarrow import fs
from pyspark.sql import functions as F

from showroom.llm import warc

SCHEMA = "page_id long, url string, html string"


def expected(rows):
    first = {}
    for page_id, _, html in rows:
        data = (html or "").encode()
        if len(data) >= 100 and page_id is not None:
            first[data] = min(page_id, first.get(data, page_id))
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        to = first.get(data)
        to = None if to == page_id else to
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if to is not None else "response", to))
    return sorted(out, key=str)


def catalogue(spark, folder, range_bytes):
    got = warc.archive_catalogue(warc.read_archives(spark, folder, range_bytes))
    return sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got.collect()), key=str)


def test_round_trip_at_any_cut(spark, scratch):
    long = "<p>größer 中文 \x1f " * 30_000
    # Made up for the test: repeated, short, empty, null and awkward pages.
    rows = [(7, "http://a/", "x" * 100), (3, "http://b/", "x" * 100), (9, None, "x" * 100), (4, "u\r\nv", "x" * 99),
            (5, "", "x" * 99), (6, "c", None), (8, "c", ""), (-2, "d", long), (11, "d", long),
            (12, "e", "WARC/1.1\r\n\r\nWARC-Type: response"), (3, "http://b/", "x" * 100), (None, "n", "y" * 200),
            (None, "n", "z" * 50)]
    rows += [(100 + i, f"http://p/{i}", hashlib.sha256(bytes([i])).hexdigest() * (1 + i % 40)) for i in range(120)]
    folder = f"file://{scratch}/archives"
    assert warc.write_archives(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n"), folder) == len(rows)
    for size in (97, 5_000, 1 << 26):
        assert catalogue(spark, folder, size) == expected(rows)


def test_damage_loses_only_the_damaged_record(scratch):
    records = [gzip.compress(f"WARC/1.1\r\nContent-Length: 3\r\n\r\n{i:03d}".encode()) for i in range(20)]
    records[5] = records[5][:12] + b"\x00\x00\x00\x00" + records[5][16:]
    path = os.path.join(scratch, "x.warc.gz")
    with open(path, "wb") as f:
        f.write(b"junk\x1f\x8b\x08junk" + b"".join(records) + records[0][:20])
    size = os.path.getsize(path)
    with fs.LocalFileSystem().open_input_file(path) as source:
        for step in (13, 100, size):
            found = [m[-3:] for start in range(0, size, step) for m in warc.members(source, start, start + step)]
            assert found == [f"{i:03d}".encode() for i in range(20) if i != 5]


def test_no_pages(spark, scratch):
    assert warc.write_archives(spark.createDataFrame([], SCHEMA), f"file://{scratch}/none") == 0


def test_ranges_are_read_by_many_tasks(spark, scratch):
    # Made up for the test: pages that hardly compress.
    pages = spark.range(400).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://example.com/"), F.col("id")).alias("url"),
        F.concat_ws("", *[F.sha2(F.concat("id", F.lit(f"/{n}")), 256) for n in range(20)]).alias("html"))
    assert warc.write_archives(pages, f"{scratch}/archives") == 400
    records = warc.read_archives(spark, f"{scratch}/archives", range_bytes=20_000)
    tasks = records.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 3 and sum(r["count"] for r in tasks) == 400
