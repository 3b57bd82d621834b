"""Labelled documents for training classifiers: which may be learned from, and a bounded sample of them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showroom.session import ship_package

Model = TypeVar("Model")

# Rows of each class, and characters of a text, that a model is trained on at most.
ROWS_PER_CLASS = 1_000
LONGEST_TEXT = 20_000

_SAMPLE = pa.schema([("order", pa.int64()), ("text", pa.string()), ("label", pa.int32())])


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents whose labels are kept for evaluation; null ids are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, label: str, train: Callable[[pd.DataFrame], Model],
        rows: int = ROWS_PER_CLASS, longest: int = LONGEST_TEXT) -> Model:
    """Train a model on at most ``rows`` texts of each class, from documents that are not held out.

    The sample follows a hash of the id, so it is the same on every run.  Only
    its ids are sent to the documents, so texts are never shuffled.  Texts over
    ``longest`` characters are left out of training, not cut.  ``train`` gets the
    columns ``text`` and ``label`` in one task, which runs again if its executor is
    lost, and only the model comes to the driver.
    """
    ship_package(docs.sparkSession)
    usable = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .withColumn("order", F.xxhash64("doc_id")))
    parts = [usable.where(F.col("label") == value).orderBy("order", "doc_id").limit(rows) for value in (0, 1)]
    sample = (docs.select("doc_id", "text").join(F.broadcast(parts[0].union(parts[1])), "doc_id")
              .where(F.length("text").between(1, longest)).select("order", "text", "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pd.concat([_SAMPLE.empty_table().to_pandas(), *(b.to_pandas() for b in batches)])
        model = train(table.sort_values(["order", "text"], ignore_index=True)[["text", "label"]])
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    trained = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(trained[0]) if trained else train(_SAMPLE.empty_table().to_pandas()[["text", "label"]])
