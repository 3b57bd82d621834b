"""Jobs that describe silver rows with a chat model, publish the keyed feature
table product_ft with a change feed, and keep the vector index in step with it.

Model answers are stored by prompt hash under the job's folder, so each
distinct prompt is sent to the model once and a retried task or a later run
reads the stored answer instead of calling again.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.functions import text as tx
from showroom.operators import features as feat
from showroom.operators import models, relational
from showroom.plans import tiers
from showroom.sources import store, tables

# Rows delivered up to this instant make the earlier feature version in the
# change-feed, merge, sync and status jobs.
EARLIER_VERSION_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)

DESCRIPTION_TEMPERATURE = 0.1
DESCRIPTION_MAX_TOKENS = 256
FEATURE_TABLE_DESCRIPTION = "Car features"


def silver_rows(spark: SparkSession, source_root: str, delivered_until: datetime | None = None) -> DataFrame:
    """Silver rows over the current state of both feeds, optionally as delivered up to an instant."""
    cars = tables.read_table(spark, source_root, "car_records")
    reviews = tables.read_table(spark, source_root, "car_reviews")
    if delivered_until is not None:
        cars = cars.filter(F.col("sync_time") <= F.lit(delivered_until))
        reviews = reviews.filter(F.col("sync_time") <= F.lit(delivered_until))
    current_cars = tiers.current_cars_from(relational.latest_versions(cars.drop("sync_time")))
    current_reviews = tiers.current_reviews_from(relational.latest_versions(reviews.drop("sync_time")))
    return relational.expect_or_drop(relational.join_reviews_to_cars(current_reviews, current_cars))


def description_prompt() -> F.Column:
    return tx.render(tx.DESCRIPTION_TEMPLATE, specs=tx.spec_text())


def description_messages() -> F.Column:
    return tx.chat_messages(tx.DESCRIPTION_SYSTEM, description_prompt())


def describe(silver: DataFrame, backend, cache_path: str, temperature: float = DESCRIPTION_TEMPERATURE,
             max_tokens: int = DESCRIPTION_MAX_TOKENS) -> DataFrame:
    """Add ``automated_description`` (spec text, a blank line, the model's text); price as double."""
    rows = silver.select(
        "Id", "car_name", "car_MSRP", "car_type", "car_color", "car_seats", "car_fuel_type",
        F.col("car_MPG").alias("car_mpg"), "car_drive_train_type", "car_towing_capacity", "car_review",
        description_messages().alias("messages"))
    answered = models.generate_once(rows, backend, cache_path, "messages", temperature, max_tokens)
    described = F.when(F.col("completion").isNotNull(), tx.append_text(tx.spec_text(), F.col("completion")))
    return answered.select(
        *[F.col(c).cast("double").alias(c) if c == "car_MSRP" else F.col(c)
          for c in relational.FEATURE_COLUMNS if c != "automated_description"],
        described.alias("automated_description"))


@dataclass(frozen=True)
class FeatureStore:
    """Folders of the feature table, its quarantine, the model-answer store and the index."""

    root: str

    @property
    def answers(self) -> str:
        return f"{self.root}/model_answers"

    @property
    def described(self) -> str:
        return f"{self.root}/described"

    @property
    def features(self) -> str:
        return f"{self.root}/product_ft"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/product_ft_quarantine"

    @property
    def index(self) -> str:
        return f"{self.root}/vector_index"

    @property
    def changes(self) -> str:
        return f"{self.root}/product_ft_changes"


def publish(described: DataFrame, fs: FeatureStore, version: int | None = None) -> DataFrame:
    """Write a new numbered version of product_ft and its changes since the version before.

    Rows of repeated or null Ids go to quarantine.
    """
    return _publish_marked(feat.mark_unique(described, "Id"), fs, version)


def _publish_marked(marked: DataFrame, fs: FeatureStore, version: int | None = None, feed: DataFrame | None = None) -> DataFrame:
    """Publish rows that are marked by ``mark_unique``; ``feed`` holds their changes if these are known."""
    spark = marked.sparkSession
    version = version or store.next_version(spark, fs.features)
    staged = store.write_version(marked, fs.described, version)
    good, bad = feat.split_marked(spark.read.parquet(staged))
    store.write_version(bad, fs.quarantine, version)
    previous = store.latest_version(spark, fs.features)
    if previous is not None:
        if feed is None:
            feed = feat.change_feed(store.read_version(spark, fs.features, previous), good, "Id", version=version)
        store.write_version(feed, fs.changes, version)
    path = store.write_version(good, fs.features, version)
    store.register_table(spark, "product_ft", path, FEATURE_TABLE_DESCRIPTION,
                         {"primary_key": "Id", "change_feed": "enabled", "version": str(version)})
    return store.read_version(spark, fs.features, version)


def _fs(spark: SparkSession, job: str) -> FeatureStore:
    return FeatureStore(store.job_dir(spark, job))


def _published(spark: SparkSession, source_root: str, fs: FeatureStore,
               delivered_until: datetime | None = None) -> DataFrame:
    described = describe(silver_rows(spark, source_root, delivered_until), models.ExtractiveChat(), fs.answers)
    return publish(described, fs)


def _two_versions(spark: SparkSession, source_root: str, fs: FeatureStore) -> tuple[DataFrame, DataFrame]:
    old = _published(spark, source_root, fs, EARLIER_VERSION_CUTOFF)
    new = _published(spark, source_root, fs)
    return old, new


# --- registered jobs -----------------------------------------------------------

def labelled_spec_text(spark: SparkSession, source_root: str) -> DataFrame:
    """Nine labelled car features of each current silver row as one text."""
    return silver_rows(spark, source_root).select("Id", "car_name", tx.spec_text().alias("specs"))


def render_description_prompt(spark: SparkSession, source_root: str) -> DataFrame:
    """The description prompt of each current silver row."""
    return silver_rows(spark, source_root).select("Id", "car_name", description_prompt().alias("prompt"))


def description_chat_messages(spark: SparkSession, source_root: str) -> DataFrame:
    """System and user messages asking a model to describe each current silver row."""
    return silver_rows(spark, source_root).select("Id", "car_name", description_messages().alias("messages"))


def generate_completions(spark: SparkSession, source_root: str) -> DataFrame:
    """One completion (or error) per description message list, one call per distinct prompt."""
    rows = description_chat_messages(spark, source_root)
    fs = _fs(spark, "completions")
    out = models.generate_once(rows, models.ExtractiveChat(), fs.answers, "messages",
                               DESCRIPTION_TEMPERATURE, DESCRIPTION_MAX_TOKENS)
    return out.select("Id", "car_name", "completion", "error")


def describe_car_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Current silver rows with a model-written description behind their spec text."""
    return describe(silver_rows(spark, source_root), models.ExtractiveChat(), _fs(spark, "describe").answers)


def describe_with_model(spark: SparkSession, source_root: str, backend) -> DataFrame:
    """The description job with any chat backend, e.g. ``models.HttpChat`` for a hosted model."""
    return describe(silver_rows(spark, source_root), backend, _fs(spark, "describe").answers)


def publish_product_features(spark: SparkSession, source_root: str) -> DataFrame:
    """A new version of product_ft keyed by Id; rows of repeated Ids are quarantined."""
    return _published(spark, source_root, _fs(spark, "publish"))


def product_feature_key_violations(spark: SparkSession, source_root: str) -> DataFrame:
    """Review Ids carried by more than one described row."""
    described = silver_rows(spark, source_root).select("Id", "car_name")
    return feat.key_violations(described, "Id", "car_name")


def product_features_change_feed(spark: SparkSession, source_root: str) -> DataFrame:
    """Changes from the feature version of rows delivered until the cutoff to the current one."""
    fs = _fs(spark, "change_feed")
    _two_versions(spark, source_root, fs)
    return store.read_version(spark, fs.changes)


def merge_product_feature_changes(spark: SparkSession, source_root: str) -> DataFrame:
    """The earlier feature version with the change feed merged in, stored as a version of its own."""
    fs = _fs(spark, "merge_changes")
    old, _ = _two_versions(spark, source_root, fs)
    return merge_changes(old, store.read_version(spark, fs.changes), fs)


def merge_changes(stored: DataFrame, feed: DataFrame, fs: FeatureStore) -> DataFrame:
    """Merge a change feed by Id into ``stored`` and keep the result as the newest feature version."""
    return store.add_version(feat.apply_changes(stored, feed, "Id"), fs.features)


def lookup_features_for_reviews(spark: SparkSession, source_root: str) -> DataFrame:
    """Published features for every current review Id; unknown Ids keep nulls."""
    published = _published(spark, source_root, _fs(spark, "lookup"))
    _, reviews = tiers.current_views(spark, source_root, ["Id"], ["Id"])
    return relational.lookup_features(reviews.select("Id"), published, "Id",
                                      [c for c in relational.FEATURE_COLUMNS if c != "Id"])


def write_index(index: DataFrame, fs: FeatureStore) -> DataFrame:
    return store.add_version(index, fs.index)


def index_current_rows(spark: SparkSession, source_root: str, fs: FeatureStore) -> DataFrame:
    """Describe, publish and index the current silver rows; returns the stored index."""
    return write_index(feat.build_index(_published(spark, source_root, fs)), fs)


def vector_index(spark: SparkSession, source_root: str, job: str = "index") -> DataFrame:
    """The stored index of the current silver rows, built in a fresh folder for ``job``."""
    return index_current_rows(spark, source_root, _fs(spark, job))


def build_vector_index(spark: SparkSession, source_root: str) -> DataFrame:
    """One embedding of each published description, with the features as payload."""
    return vector_index(spark, source_root, "build_index")


def sync_vector_index(spark: SparkSession, source_root: str) -> DataFrame:
    """The index of the earlier feature version, synced through the change feed."""
    fs = _fs(spark, "sync_index")
    old, _ = _two_versions(spark, source_root, fs)
    old_index = write_index(feat.build_index(old), fs)
    return write_index(feat.sync_index(old_index, store.read_version(spark, fs.changes)), fs)


def vector_index_status(spark: SparkSession, source_root: str) -> DataFrame:
    """Fresh, stale, missing and orphaned keys of the earlier index against the current features."""
    fs = _fs(spark, "index_status")
    old, new = _two_versions(spark, source_root, fs)
    old_index = write_index(feat.build_index(old), fs)
    states = spark.createDataFrame([(s,) for s in feat.INDEX_STATES], "state string")
    return feat.index_status(new, old_index, states)


def refresh_features(spark: SparkSession, source_root: str, fs: FeatureStore,
                     delivered_until: datetime | None = None) -> DataFrame:
    """Describe new silver rows, publish a new feature version and bring the index in step.

    Only prompts without a stored answer reach the model, and only new or edited
    descriptions are embedded.  An index version has the number of the feature
    version that it reflects, so a run after a stop sees what is still to be done,
    wherever the stop was.  A run with nothing new writes nothing.
    """
    described = describe(silver_rows(spark, source_root, delivered_until), models.ExtractiveChat(), fs.answers)
    published = store.latest_version(spark, fs.features)
    if published is None:
        publish(described, fs, 1)
        published = 1
    else:
        # Read several times below, and once more to be published.
        marked = feat.mark_unique(described, "Id").checkpoint()
        good, bad = feat.split_marked(marked)
        feed = feat.change_feed(store.read_version(spark, fs.features, published), good, "Id", version=published + 1).checkpoint()
        held = store.read_version(spark, fs.quarantine)
        if not feed.isEmpty() or not bad.exceptAll(held).isEmpty() or not held.exceptAll(bad).isEmpty():
            published += 1
            _publish_marked(marked, fs, published, feed)
    features = store.read_version(spark, fs.features, published)
    indexed = store.latest_version(spark, fs.index)
    if indexed is None:
        store.write_version(feat.build_index(features), fs.index, published)
    elif indexed != published:
        # The changes since the version before are stored; an index further behind needs them all.
        feed = (store.read_version(spark, fs.changes, published) if indexed == published - 1 else
                feat.change_feed(store.read_version(spark, fs.features, indexed), features, "Id", version=published))
        store.write_version(feat.sync_index(store.read_version(spark, fs.index, indexed), feed), fs.index, published)
    else:
        return store.read_version(spark, fs.index, indexed)
    index = store.read_version(spark, fs.index, published)
    states = spark.createDataFrame([(s,) for s in feat.INDEX_STATES], "state string")
    lagging = feat.index_status(features, index, states).where("state <> 'fresh' and keys > 0").collect()
    if lagging:
        raise RuntimeError(f"the index does not follow the features: {lagging}")
    return index


def refresh_features_and_index(spark: SparkSession, source_root: str) -> DataFrame:
    """Entry point: features and index brought up to date with everything delivered."""
    return refresh_features(spark, source_root, _fs(spark, "features_and_index"))


_SPECS_SQL = """'Price: ' || coalesce(car_MSRP::VARCHAR, 'None')
  || ', Car Type: ' || coalesce(car_type, 'None') || ', Color: ' || coalesce(car_color, 'None')
  || ', Number of Seats: ' || coalesce(car_seats::VARCHAR, 'None') || ', Fuel Type: ' || coalesce(car_fuel_type, 'None')
  || ', Miles-per-gallon: ' || coalesce(car_MPG::VARCHAR, 'None')
  || ', Drive Train Type: ' || coalesce(car_drive_train_type, 'None')
  || ', Towing Capacity: ' || coalesce(car_towing_capacity::VARCHAR, 'None')
  || ', Reviews: ' || coalesce(car_review, 'None')"""

# DuckDB SQL stating the labelled spec text of every current silver row.
SPEC_TEXT_SQL = tiers.CURRENT_SILVER_SQL.replace("SELECT * FROM silver", f"""
SELECT Id, car_name, {_SPECS_SQL} AS specs
FROM silver""")

# White space as the stand-in generator splits words: ASCII white space, the
# information separators, NEL, and the Unicode space, line and paragraph separators.
_WHITE_SPACE_RE = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+"

# DuckDB SQL stating the described rows (spec text, a blank line, the first 256 words of the prompt).
DESCRIBED_SQL = tiers.CURRENT_SILVER_SQL.replace("SELECT * FROM silver", f"""
SELECT Id, car_name, car_MSRP::DOUBLE AS car_MSRP, car_type, car_color, car_seats, car_fuel_type, car_MPG AS car_mpg,
       car_drive_train_type, car_towing_capacity, car_review,
       specs || chr(10) || chr(10) || array_to_string(list_slice(list_filter(regexp_split_to_array(
           'Describe the strengths of this car and the buyers who would love it.' || chr(10) || chr(10)
           || 'Specifications: ' || specs, '{_WHITE_SPACE_RE}'), lambda w: w <> ''), 1, 256), ' ') AS automated_description
FROM (SELECT *, {_SPECS_SQL} AS specs FROM silver)""")

# DuckDB SQL stating the published feature table: described rows whose Id occurs once.
PUBLISHED_SQL = f"SELECT * FROM ({DESCRIBED_SQL}) QUALIFY count(*) OVER (PARTITION BY Id) = 1"

# Review Ids carried by more than one current silver row.
KEY_VIOLATIONS_SQL = tiers.CURRENT_SILVER_SQL.replace("SELECT * FROM silver", """
SELECT Id, count(*) AS row_count, list_sort(list(DISTINCT car_name)) AS car_names
FROM silver GROUP BY Id HAVING count(*) > 1""")
