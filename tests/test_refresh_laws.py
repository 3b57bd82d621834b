"""Laws of the refresh entry points across several runs."""

import os

from helpers import as_multiset
from showroom.operators import features as feat
from showroom.plans import features, search
from showroom.sources import store, tables


def test_features_and_index_refresh_equals_a_fresh_build(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    fs = features.FeatureStore(f"{scratch}/incremental")
    features.refresh_features(spark, folder, fs, features.EARLIER_VERSION_CUTOFF)
    synced = features.refresh_features(spark, folder, fs)
    versions = store.versions(spark, fs.features)
    again = features.refresh_features(spark, folder, fs)
    assert store.versions(spark, fs.features) == versions
    fresh = features.index_current_rows(spark, folder, features.FeatureStore(f"{scratch}/fresh"))
    assert as_multiset(synced.select(*fresh.columns).collect()) == as_multiset(fresh.collect())
    assert as_multiset(again.select(*fresh.columns).collect()) == as_multiset(fresh.collect())
    states = spark.createDataFrame([(s,) for s in feat.INDEX_STATES], "state string")
    published = store.read_version(spark, fs.features)
    status = {r.state: r.keys for r in feat.index_status(published, synced, states).collect()}
    assert status["stale"] == status["missing"] == status["orphaned"] == 0


def test_refresh_after_a_stop_at_any_write(spark, data_dir, scratch, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    fresh = as_multiset(features.index_current_rows(spark, folder, features.FeatureStore(f"{scratch}/fresh")).collect())
    write = store.write_version
    for first_run_done in (False, True):
        for allowed in range(5):
            fs = features.FeatureStore(f"{scratch}/stopped-{first_run_done}-{allowed}")
            if first_run_done:
                features.refresh_features(spark, folder, fs, features.EARLIER_VERSION_CUTOFF)
            left = [allowed]

            def stopping(df, path, version):
                if not left[0]:
                    raise KeyboardInterrupt
                left[0] -= 1
                return write(df, path, version)

            monkeypatch.setattr(store, "write_version", stopping)
            try:
                features.refresh_features(spark, folder, fs)
            except KeyboardInterrupt:
                pass
            monkeypatch.setattr(store, "write_version", write)
            assert as_multiset(features.refresh_features(spark, folder, fs).collect()) == fresh


def test_a_stop_before_the_marker_keeps_the_version_before(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    store.add_version(spark.range(3), path)
    write_text = store.write_text

    def stopping(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(store, "write_text", stopping)
    try:
        store.add_version(spark.range(5), path)
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(store, "write_text", write_text)
    assert store.latest_version(spark, path) == 1 and store.read_version(spark, path).count() == 3
    assert store.add_version(spark.range(7), path).count() == 7
    assert store.latest_version(spark, path) == 3
