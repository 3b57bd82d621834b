"""Personal data: finding it, finding the words that give it away, and taking both out.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Removing those is not enough if another word of the text tells which it was.  What
a word reveals is measured on the whole corpus, in bits: how much is still unknown
about an entity once the word is known, and how much less that is than without the
word.  Both follow from the share of the word's texts that hold the entity, so a
larger corpus of the same kind changes no verdict.  Revealing words are taken out
like the entity itself, wherever they stand in a text that holds it.

Everything here is made of Spark's own functions.  Places count code points from
0, and an end is the place after the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.sources import store, tables

# The patterns start only where a run of their characters starts, and never give
# back what they have read, so their time is linear in the text.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_PART = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])$"

# A word that can reveal an entity: four letters or more, and no part of a code with digits.
TERM = r"(?<![\p{L}\p{M}\p{N}_])\p{L}[\p{L}\p{M}]{3,}+(?![\p{N}_])"
# A word is taken out if it leaves at most so many bits of an entity unknown: 1 is the toss of a coin.
UNKNOWN_UP_TO = 1.0
# It must also have told so many bits, or every word would reveal what most texts hold.
TOLD_FROM = 1.0
# A word is judged as if it stood in so many more texts without the entity.
MORE_TEXTS = 0.5

_SPANS = "array<struct<start:int,end:int,value:string>>"


def located(text: Column, pattern: str, wanted: Callable[[Column], Column] = Column.isNotNull) -> Column:
    """The wanted matches of a pattern with their places, from left to right."""
    pieces = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(wanted(piece["value"]), F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(pieces, nothing, step, lambda done: done["spans"])


def personal_spans(text: Column) -> Column:
    """Personal data in a text as ``kind, start, end, value``, by kind and then by place."""
    def digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    # What a text must hold to have a match at all; most texts are done with after this.
    kinds = (
        ("email", EMAIL, F.contains(text, F.lit("@")), lambda v: F.lit(True)),
        ("ip", IP, text.rlike(IP), lambda v: F.forall(F.split(v, r"\."), lambda part: part.rlike(IP_PART))),
        ("card", CARD, text.rlike("[0-9 -]{16}"),
         lambda v: F.length(digits(v)).between(16, 19) & F.call_function("luhn_check", digits(v))),
        ("phone", PHONE, F.contains(text, F.lit("+")), lambda v: F.length(digits(v)).between(8, 15)),
    )

    def of_kind(kind: str, pattern: str, possible: Column, valid) -> Column:
        found = F.filter(located(text, pattern), lambda s: valid(s["value"]))
        return F.when(possible, F.transform(found, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))) \
            .otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))

    return F.concat(*(of_kind(*k) for k in kinds))


def blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, so that all else keeps its place."""
    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        end = F.greatest(done["at"], span["end"])
        blanks = F.repeat(F.lit(" "), end - F.greatest(done["at"], span["start"]))
        return F.struct(end.alias("at"), F.concat(done["out"], between, blanks).alias("out"))

    places = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    return F.aggregate(places, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def distinct_words(text: Column) -> Column:
    """Every word of a text that can reveal an entity, once and in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def reveals(together: Column, term_texts: Column, entity_texts: Column, texts: Column) -> Column:
    """Whether a word that stands with an entity in ``together`` texts gives it away."""
    unknown = -F.log2(together / (term_texts + MORE_TEXTS))
    unknown_before = -F.log2(entity_texts / texts)
    return (unknown <= UNKNOWN_UP_TO) & (unknown_before - unknown >= TOLD_FROM)


def entity_groups(held: DataFrame) -> DataFrame:
    """``copy, held_in, entity_texts``: the entities of each text, as one where they stand in the same texts.

    Such entities are revealed by the same words, so a list of thousands of addresses
    that stand nowhere else is judged once.  ``held_in`` is a hash of the set of texts.
    """
    entities = held.select("copy", F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))).alias("entity"))
    groups = entities.groupBy("entity").agg(F.bit_xor("copy").alias("held_in"), F.count(F.lit(1)).alias("entity_texts"))
    return entities.join(groups, "entity").select("copy", "held_in", "entity_texts").distinct()


def revealing_words(docs: DataFrame, found: DataFrame, folder: str) -> DataFrame:
    """``copy, words``: for each distinct text, the words that reveal an entity in it.

    ``found`` has ``copy``, ``spans`` and, where there are spans, ``rest``: the text without them.
    """
    spark = docs.sparkSession
    held = found.where("rest is not null").select("copy", "spans", "rest").dropDuplicates(["copy"])
    text = F.coalesce("text", F.lit(""))
    spread = (docs.select(text.alias("text"), F.xxhash64(text).alias("copy")).dropDuplicates(["copy"])
              .select(F.explode(distinct_words(blanked(F.col("text"), personal_spans(F.col("text"))))).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("term_texts")))
    words = held.select("copy", F.explode(distinct_words(F.col("rest"))).alias("term")).join(spread, "term")
    texts = found.agg(F.approx_count_distinct("copy", 0.01).alias("texts"))
    # Most words stand in too many other texts to reveal the entity, even if they stood in all texts with it.
    at_most = F.least("entity_texts", "term_texts")
    pairs = (words.join(entity_groups(held), "copy").join(F.broadcast(texts))
             .where(reveals(at_most, F.col("term_texts"), F.col("entity_texts"), F.col("texts"))))
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema(pairs.schema).parquet(f"{folder}/pairs")
    revealing = (pairs.groupBy("held_in", "term", "entity_texts", "term_texts", "texts").agg(F.count(F.lit(1)).alias("together"))
                 .where(reveals(*map(F.col, ("together", "term_texts", "entity_texts", "texts")))))
    return (pairs.join(revealing, ["held_in", "entity_texts", "term"], "left_semi")
            .groupBy("copy").agg(F.collect_set("term").alias("words")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, spans, terms``: personal data, and the words of the text that reveal it.

    ``copy`` is a hash of the text, so rows with one id and different texts stay
    apart.  A null text is empty.  Copies of a text count once as evidence that a
    word reveals something.
    """
    text = F.coalesce("text", F.lit(""))
    found = (docs.select("doc_id", text.alias("text")).withColumn("spans", personal_spans(F.col("text")))
             .select("doc_id", F.xxhash64("text").alias("copy"), "spans",
                     F.when(F.size("spans") > 0, blanked(F.col("text"), F.col("spans"))).alias("rest")))
    folder = store.job_dir(docs.sparkSession, "personal-data")
    found.write.parquet(f"{folder}/spans")
    found = docs.sparkSession.read.schema(found.schema).parquet(f"{folder}/spans")

    places = F.transform(located(F.col("rest"), TERM, lambda word: F.array_contains("words", F.lower(word))),
                         lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end")))
    terms = (found.where("rest is not null").select("doc_id", "copy", "rest").join(revealing_words(docs, found, folder), "copy")
             .select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), places.alias("terms")).dropDuplicates(["_id", "_copy"]))
    return (found.select("doc_id", "copy", "spans")
            .join(terms, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left")
            .select("doc_id", "copy", "spans", F.coalesce("terms", F.array().cast("array<struct<start:int,end:int>>")).alias("terms")))


def take_out(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind, such as ``<EMAIL>``.

    Words that reveal it become ``<TERM>``.  Columns stay as they are but for
    ``text``, and for ``n_chars`` where there is one.  A null text stays null.
    """
    found = find_personal_data(docs).where("size(spans) > 0")
    every = F.concat(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.upper(s["kind"]).alias("tag"))),
                     F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("TERM").alias("tag"))))
    found = found.select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), F.array_sort(every).alias("_spans")) \
        .dropDuplicates(["_id", "_copy"])

    def step(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["out"])
                        .otherwise(F.concat(done["out"], between, F.lit("<"), span["tag"], F.lit(">"))).alias("out"))

    clean = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_copy")), "left")
    cleaned = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars"))
                                     .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return cleaned.select(*docs.columns)


def span_report(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data for each document; places are written ``kind:start:end``.

    ``term_chars`` tells how many characters of other words go with it.
    """
    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(docs)
    terms = F.array_join(F.transform("terms", lambda s: F.concat_ws(":", F.lit("term"), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, ("email", "ip", "card", "phone"))
    lost = F.aggregate("terms", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("term_chars")
    return (found.select("doc_id", *counts, places(F.col("spans")).alias("base"), terms.alias("terms"), lost)
            .select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"),
                    F.array_join(F.filter(F.array("base", "terms"), lambda s: s != ""), ",").alias("spans"), "term_chars"))


def document_privacy(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, so that it can be taken out before training."""
    return span_report(tables.read_table(spark, folder, "documents"))
