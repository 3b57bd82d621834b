"""From raw documents to tokens for training, in stages that each read what the one before kept.

Each stage is a function of (spark, docs, folder of the source tables).  ``run``
writes what a stage returns to the shared folder and reads it again, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.llm import mixing, near_duplicates, privacy, tokens, toxicity
from showroom.llm.labelled import fit
from showroom.sources import store, tables


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose worst passage scores below the limit for toxicity; those without text stay."""
    labels = spark.read.parquet(tables.table_path(folder, "labels"))
    model = fit(docs, labels, "toxic", toxicity.train)
    column = "toxicity"
    while column in docs.columns:
        column += "_"
    return toxicity.score(docs, model, out=column).where(F.col(column) < toxicity.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def take_out_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with personal data and the words that reveal it replaced."""
    return privacy.take_out(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without words have no part in it."""
    return mixing.repeat_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in the mix, with its id and source; no text gives no ids."""
    return tokens.encode(docs, tokens.ranks_file()).select("doc_id", "source", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", take_out_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents and return the tokens of the training corpus."""
    docs = tables.read_table(spark, folder, "documents")
    out = store.job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, folder)
        kept.write.parquet(f"{out}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{out}/{number}")
    return docs
