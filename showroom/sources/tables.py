"""Declared schemas of the CRM and assistant tables, and batch and stream readers.

Every source is read with its declared schema, never an inferred one, so a
stream started today keeps reading files delivered next year.  A table lives at
``<root>/<name>.parquet``, which may be one Parquet file or a folder of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
_TS, _DEC = T.TimestampType(), T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CAR_RECORDS = _schema(
    ("Id", _S), ("Name__c", _S), ("MSRP_c__c", _DEC), ("Current_Inventory_c__c", _I),
    ("Car_Type_c__c", _S), ("Primary_Competitor_c__c", _S), ("Color_c__c", _S),
    ("Seats_c__c", _I), ("Fuel_Type_c__c", _S), ("MPG_c__c", _I),
    ("Drive_Train_Type_c__c", _S), ("Towing_Capacity_c__c", _I), ("IsDeleted", _B),
    ("LastModifiedDate", _TS), ("sync_time", _TS),
)

CAR_REVIEWS = _schema(
    ("Id", _S), ("Name", _S), ("Car_Name__c", _S), ("Rating__c", _I), ("Review__c", _S),
    ("CreatedDate", _TS), ("LastModifiedDate", _TS), ("IsDeleted", _B), ("sync_time", _TS),
)

CRM_ACCOUNTS = _schema(
    ("account_id", _L), ("Id", _S), ("FirstName", _S), ("LastName", _S),
    ("Preferences__c", _S), ("Previous_Buyer__c", _B), ("LastModifiedDate", _TS),
)

BUYER_REQUESTS = _schema(
    ("request_id", _L), ("submitted_at", _TS), ("received_at", _TS), ("channel", _S),
    ("account_id", _L), ("request_text", _S),
)

CHAT_TURNS = _schema(
    ("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S), ("sent_at", _TS),
    ("account_id", _L),
)

MODEL_REPLIES = _schema(
    ("reply_id", _L), ("called_at", _TS), ("endpoint", _S), ("prompt_hash", _S),
    ("status_code", _I), ("latency_ms", _I), ("response", _S),
)

EMBEDDINGS = _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I))

DOCUMENTS = _schema(
    ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L),
)

BENCHMARK = _schema(("item_id", _L), ("text", _S))

SCHEMAS: dict[str, T.StructType] = {
    "car_records": CAR_RECORDS,
    "car_reviews": CAR_REVIEWS,
    "crm_accounts": CRM_ACCOUNTS,
    "buyer_requests": BUYER_REQUESTS,
    "chat_turns": CHAT_TURNS,
    "model_replies": MODEL_REPLIES,
    "embeddings": EMBEDDINGS,
    "documents": DOCUMENTS,
    "benchmark": BENCHMARK,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a named table under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Incremental read of a named table: each run sees only files not yet processed.

    A folder table is streamed as it is; a single-file table is streamed from its
    parent folder through a file-name filter, since the file source lists folders.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
