"""Tables that grow by parts: every state reads back whole, and only the buckets of wanted keys are opened."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from showroom.sources import parts, store


def added_up(rows):
    return rows.groupBy("name").agg(F.sum("n").alias("n"))


def totals(rows):
    return {r["name"]: r["n"] for r in added_up(rows).collect()}


def test_parts_are_merged_by_eights_and_a_lost_merge_loses_nothing(spark, scratch, monkeypatch):
    path, want = f"{scratch}/counts", {}
    write = store.write_version

    def stopping(df, target, version, **more):
        if target.endswith("_merged1") and version == 8:
            raise RuntimeError("stopped")
        return write(df, target, version, **more)

    monkeypatch.setattr(store, "write_version", stopping)
    for number in range(1, 18):
        # The third part is empty, and one name is null.
        new = {} if number == 3 else {None: 1, "always": number, f"name {number % 5}": 1}
        rows = spark.createDataFrame(list(new.items()), "name string, n long").coalesce(1)
        if number == 8:
            with pytest.raises(RuntimeError, match="stopped"):
                parts.add(rows, path, number, "name", added_up)
        else:
            parts.add(rows, path, number, "name", added_up)
        want = {name: want.get(name, 0) + new.get(name, 0) for name in {*want, *new}}
        if number in (3, 8, 16, 17):
            assert totals(parts.read(spark, path, rows.schema, number)) == want
    assert parts.covering(spark, path, 0, 17) == [(0, 17), (1, 16), *((0, n) for n in range(8, 0, -1))]
    assert totals(parts.read(spark, path, rows.schema, 17, after=16)) == new


def test_only_the_buckets_of_wanted_keys_are_read(spark, scratch):
    path = f"{scratch}/counts"
    rows = spark.range(400).select(F.concat(F.lit("name "), "id").alias("name"), F.lit(1).cast("long").alias("n"))
    for number in range(1, 9):
        parts.add(rows, path, number, "name", added_up)
    wanted = rows.where("name = 'name 7'")
    buckets = parts.buckets_of(wanted, "name")
    files = [f for f in Path(parts.level_path(path, 1)).rglob("*.parquet")]
    others = [f for f in files if f.parent.name != f"bucket={min(buckets) % parts.bucket_count(1)}"]
    assert len(others) >= len(files) - 2 > 50
    for file in others:
        # Deliberately broken, so that reading any of them fails.
        file.write_bytes(b"broken for the test")
    got = parts.read(spark, path, rows.schema, 8, buckets=buckets)
    assert totals(got.where("name = 'name 7'")) == {"name 7": 8}
    with pytest.raises(Exception):
        parts.read(spark, path, rows.schema, 8).collect()
