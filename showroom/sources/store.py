"""Where jobs keep their tables, checkpoints and snapshots.

All stored state lives under one shared folder named by the session's
``spark.checkpoint.dir``, so that any executor or a restarted driver finds it.
Tables are Parquet folders registered in Spark's catalog with a comment and
properties; versioned tables write one folder per version and never overwrite a
folder that a reader may hold.  A version counts once its own marker file is there,
so a stop at any point leaves the version before it in place.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    A session on one machine that names none gets a scratch folder; on a cluster
    that is an error, since executors could not reach it.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and (sc.master == "local" or sc.master.startswith("local[")):
            path = tempfile.mkdtemp(prefix="showroom-state-")
        if not path:
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/showroom/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path`` (0 when it does not exist)."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def register_table(spark: SparkSession, name: str, path: str, comment: str,
                   properties: dict[str, str] | None = None, schema: T.StructType | None = None) -> None:
    """Register a Parquet folder as table ``name`` with a comment and properties.

    The table is external: dropping the catalog entry never removes its data.  A
    table that exists with the same columns is moved in one step, so readers
    always find it.  ``schema`` is needed where the folder has no file yet.
    Properties can be changed later with ``set_properties``.
    """
    if not _NAME.match(name):
        raise ValueError(f"bad table name {name!r}")
    props = properties or {}
    schema = schema or spark.read.parquet(path).schema
    columns = [(f.name, f.dataType.simpleString()) for f in schema]
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(path)}")
        set_properties(spark, name, {"comment": comment, **props})
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({', '.join(f'`{c}` {kind}' for c, kind in columns)}) USING parquet "
                  f"LOCATION {_quote(path)} COMMENT {_quote(comment)}")
        if props:
            set_properties(spark, name, props)
    write_text(spark, f"{path}/_table.json", json.dumps(
        {"name": name, "comment": comment, "properties": props}, sort_keys=True))


def set_properties(spark: SparkSession, name: str, properties: dict[str, str]) -> None:
    prop_sql = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({prop_sql})")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def refresh_view(df: DataFrame, path: str, name: str, comment: str, state: str = "") -> DataFrame:
    """Materialized view: the stored result is replaced on each refresh.

    Each refresh writes a new version folder and then moves the catalog entry to
    it, so a reader of the previous version is never cut off mid-read.  ``state``
    tells what the result was made from; a view made from the same is left as it is.
    """
    spark = df.sparkSession
    version = latest_version(spark, path)
    if version is None or not state or read_text(spark, _marker(path, version)) != state:
        version = next_version(spark, path)
        write_version(df, path, version, state)
    register_table(spark, name, f"{path}/v={version:06d}", comment, {"quality": "gold"})
    return read_version(spark, path, version)


def versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for d in list_dirs(spark, path):
        if d.startswith("v="):
            out.append(int(d[2:]))
    return sorted(out)


_MARKER = "_complete-"


def _marker(path: str, version: int) -> str:
    return f"{path}/{_MARKER}{version:06d}"


def complete_versions(spark: SparkSession, path: str) -> set[int]:
    """The versions that were written to their end."""
    return {int(n.removeprefix(_MARKER)) for n in list_files(spark, path) if n.startswith(_MARKER)}


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The highest version that was written to its end."""
    return max(complete_versions(spark, path), default=None)


def next_version(spark: SparkSession, path: str) -> int:
    known = versions(spark, path)
    return (known[-1] + 1) if known else 1


def write_version(df: DataFrame, path: str, version: int, state: str = "", by: str | None = None) -> str:
    """Write one numbered snapshot and only then mark it as complete, with ``state`` in its marker.

    ``by`` names a column whose values get a folder each.
    """
    target = f"{path}/v={version:06d}"
    df.write.mode("overwrite").parquet(target, partitionBy=by)
    write_text(df.sparkSession, _marker(path, version), state)
    return target


def add_version(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the next version and read it back."""
    version = next_version(df.sparkSession, path)
    write_version(df, path, version)
    return read_version(df.sparkSession, path, version)


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    if version is None:
        version = latest_version(spark, path)
        if version is None:
            raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(f"{path}/v={version:06d}")
