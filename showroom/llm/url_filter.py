"""Which URLs to crawl or keep: rules first, gradient-boosted trees for the rest.

A rule names a host, with all its subdomains, and the start of a path; the
longest rule that fits decides.  The URLs that rules decide are also labelled
examples.  Trees learn from them what blocked URLs look like: length, depth,
share of digits, entropy, parameters, and how often URLs with the same host
suffix are blocked.  They judge every URL that no rule fits.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.sources import tables

# Host, start of the path, and verdict.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Labelled URLs that the trees are trained on, about, at most.
TRAINING_ROWS = 50_000

FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "suffix_blocked", "domain_blocked"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for null or a URL without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as a struct of its text and verdict, or null."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered]
    return F.coalesce(*fits)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers read off the URL itself; a null URL has zeros."""
    text = F.coalesce(url, F.lit(""))
    length = F.length(text)

    def share(c: Column) -> Column:
        return (length - F.length(F.replace(text, c, F.lit("")))) / length

    entropy = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                          lambda total, c: total - F.when(F.length(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    return {
        "length": length.cast("double"),
        "depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.when(length > 0, F.regexp_count(text, F.lit("[0-9]")) / length).otherwise(0.0),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
        "parameters": F.regexp_count(text, F.lit("[?&][^?&#]")).cast("double"),
        "host_labels": F.size(F.split(host, r"\.")).cast("double"),
    }


def with_blocked_rates(urls: DataFrame, suffix: str, name: str, weight: Column) -> DataFrame:
    """The URLs with the share of blocked ones among the labelled URLs of their suffix; 0.5 without any.

    Labelled URLs are in two halves, and each is told only what the other half says.
    Otherwise the rate of a rare suffix would give away the label that it came from.
    """
    def evidence(half: int) -> list[Column]:
        inside = F.when(F.col("half") == half, weight)
        return [F.coalesce(F.sum(inside * F.col("label")), F.lit(0.0)).alias(f"blocked{half}"),
                F.coalesce(F.sum(inside), F.lit(0.0)).alias(f"all{half}")]

    def told(kind: str) -> Column:
        return (F.when(F.col("half") == 0, F.col(f"{kind}1")).when(F.col("half") == 1, F.col(f"{kind}0"))
                .otherwise(F.col(f"{kind}0") + F.col(f"{kind}1")))

    counts = urls.where("label is not null").groupBy(suffix).agg(*evidence(0), *evidence(1))
    rate = F.coalesce((told("blocked") + 5) / (told("all") + 10), F.lit(0.5))
    return urls.join(counts, suffix, "left").withColumn(name, rate).drop("blocked0", "all0", "blocked1", "all1")


def judge(pages: DataFrame, rules=RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Verdict for the URL of every page: ``page_id, host, path, rule, verdict, blocked_score``.

    The verdict is the rule's or, where ``rule`` is null, that of the trees.  If
    the rules decide no URL all others are allowed, and if they decide all alike
    the others are decided so too.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("label", (F.col("fit.verdict") == "block").cast("double")) \
        .withColumns({"suffix1": F.substring_index("host", ".", -1), "suffix2": F.substring_index("host", ".", -2),
                      "half": F.when(F.col("label").isNotNull(), F.pmod(F.xxhash64("url"), F.lit(2)))})
    labelled = ruled.where("label is not null")
    counts = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        other = "block" if set(counts) == {1.0} else "allow"
        return ruled.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                            F.coalesce("fit.verdict", F.lit(other)).alias("verdict"),
                            F.lit(None).cast("double").alias("blocked_score"))
    total = sum(counts.values())
    # Both verdicts weigh the same in training, so that a URL without evidence is not blocked for their shares.
    weight = F.when(F.col("label") == 1.0, total / (2 * counts[1.0])).otherwise(total / (2 * counts[0.0]))
    known = with_blocked_rates(ruled, "suffix1", "suffix_blocked", weight)
    known = with_blocked_rates(known, "suffix2", "domain_blocked", weight)
    known = known.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path")))
    kept = int(min(1.0, training_rows / total) * 1_000_000)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
    sample = assembled.where(F.col("label").isNotNull()
                             & (F.pmod(F.xxhash64("url", "page_id"), F.lit(1_000_000)) < kept))
    trees = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", maxIter=12, maxDepth=4, stepSize=0.3, seed=1)
    model = trees.fit(sample.select("features", "label", weight.alias("weight")))
    judged = model.transform(assembled)
    from_trees = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", from_trees).alias("verdict"),
                         F.element_at(vector_to_array("probability"), 2).alias("blocked_score"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Decide for every crawled page whether its URL is wanted in the corpus."""
    return judge(spark.read.parquet(tables.table_path(folder, "pages")))
