"""Tests for versioned table layers and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from orderlake.sources import layers
from orderlake.sources.layers import ConcurrentPublish, Layer
from orderlake.sources.scratch import CHECKPOINT_DIR_KEY, Scratch
from tests.helpers import collect_as_dict


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "a layer"))


def create_labelled_df(spark, start, end, label):
    return spark.range(start, end, numPartitions=1).withColumn("label", F.lit(label))


def test_create_adds_empty_typed_tables_and_preserves_existing_by_default(spark, layer):
    layer.replace("a", spark.range(3))
    snapshot = layer.create(
        {"a": "id bigint", "b": "at timestamp_ntz, price decimal(10,2)"}
    )
    assert (snapshot.table("a").count(), snapshot.table("b").count()) == (3, 0)
    assert snapshot.table("b").dtypes == [
        ("at", "timestamp_ntz"),
        ("price", "decimal(10,2)"),
    ]

    reset_snapshot = layer.create({"a": "id bigint"}, drop_existing=True)
    assert reset_snapshot.table("a").isEmpty()
    with pytest.raises(LookupError):
        reset_snapshot.table("b")


def test_publish_is_atomic_and_snapshots_are_isolated(spark, layer):
    old_snapshot = layer.create({"a": "id bigint", "b": "id bigint"})
    draft = layer.draft()
    draft.write("a", spark.range(2))
    draft.write("b", spark.range(5))
    assert [layer.snapshot().table(name).count() for name in "ab"] == [0, 0]
    draft.publish()
    assert [layer.snapshot().table(name).count() for name in "ab"] == [2, 5]
    assert old_snapshot.table("a").isEmpty()


def test_concurrent_publish_rejects_second_writer(layer):
    first_draft = layer.draft()
    second_draft = layer.draft()
    first_draft.publish(writer="first")
    with pytest.raises(ConcurrentPublish):
        second_draft.publish(writer="second")
    assert layer.snapshot().notes == {"writer": "first"}


def test_upserts_replace_rows_and_respect_max_parts(spark, layer, monkeypatch):
    monkeypatch.setattr(layers, "MAX_PARTS", 3)
    layer.replace("t", create_labelled_df(spark, 0, 5_000, 0))
    (base_part,) = layer.snapshot().tables["t"].parts
    expected = dict.fromkeys(range(5_000), 0)
    for label, start in enumerate([4_998, 4_999, 7, 4_997, 8], start=1):
        draft = layer.draft()
        draft.upsert("t", create_labelled_df(spark, start, start + 4, label), ["id"])
        snapshot = draft.publish()
        expected |= dict.fromkeys(range(start, start + 4), label)
        assert collect_as_dict(snapshot.table("t"), "id", "label") == expected
        lookup_result = collect_as_dict(
            snapshot.lookup("t", spark.range(4_990, 6_000)), "id", "label"
        )
        assert lookup_result == {
            key: value for key, value in expected.items() if key >= 4_990
        }
        assert len(snapshot.tables["t"].parts) <= 3
        assert snapshot.tables["t"].parts[0] == base_part


def test_draft_resumes_only_with_matching_key(spark, layer):
    def run_draft(resume_key, num_rows):
        draft = layer.draft(resume_key)
        draft.step(["t"], lambda: draft.write("t", spark.range(num_rows)))
        return draft.table("t").count()

    assert [
        run_draft("x", 1),
        run_draft("x", 2),
        run_draft("y", 3),
        run_draft(None, 4),
    ] == [1, 1, 3, 4]


def test_unused_folders_excludes_live_tables_and_active_drafts(spark, layer):
    layer.replace("kept", spark.range(1))
    layer.replace("replaced", spark.range(1))
    (old_part,) = layer.snapshot().tables["replaced"].parts
    layer.replace("replaced", spark.range(2))
    layer.draft().write("unfinished", spark.range(1))
    assert layer.unused_folders(layer.latest_version()) == [
        layer.path(old_part.rpartition("/")[0])
    ]


def test_scratch_space_removes_only_its_own_directory(spark):
    with Scratch(spark) as outer:
        materialized_df = outer.keep(spark.range(3))
        with Scratch(spark) as inner:
            inner.keep(spark.range(1))
        assert not Path(urlparse(inner.path).path).exists()
        assert materialized_df.count() == 3
    assert Path(urlparse(outer.path).path).parent.exists()


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        Scratch(SimpleNamespace(conf={}, sparkContext=spark_context))
