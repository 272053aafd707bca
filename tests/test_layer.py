"""Tests for atomic table publishing and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from caskledger.errors import LedgerError, PublishError, TableError
from caskledger.operators.keys import add_sorted_surrogate_key
from caskledger.plans import steps
from caskledger.plans.gold import publish_gold
from caskledger.plans.silver import publish_silver
from caskledger.sources.tables import read_feeds
from caskledger.storage import scratch
from caskledger.storage.layer import Layer
from tests.support import values, write_tables


def test_failed_publish_rolls_back_and_leaves_no_orphan_files(spark, layer, tmp_path):
    with layer.publish() as draft:
        draft.replace_all({"a": spark.range(1), "b": spark.range(2)})
    files_before = set(tmp_path.rglob("*.parquet"))

    with pytest.raises(PublishError, match="layer 'layer'"), layer.publish() as draft:
        assert draft.replace("a", spark.range(5)).count() == 5
        assert layer.read("a").count() == 1
        draft.replace("b", spark.range(5).select((1 / F.col("id")).alias("id")))

    assert (layer.read("a").count(), layer.read("b").count()) == (1, 2)
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_failed_write_cancels_other_writes_in_same_publish(spark, layer):
    long_running_df = spark.range(10**15, numPartitions=1).filter("hash(id) = 0")
    failing_df = spark.range(1).select((1 / F.col("id")).alias("id"))
    with pytest.raises(PublishError, match="DIVIDE_BY_ZERO"), layer.publish() as draft:
        draft.replace_all({"endless": long_running_df, "failing": failing_df})


def test_snapshots_are_isolated_and_views_reflect_source_table(spark, layer):
    with layer.publish() as draft:
        draft.replace("numbers", spark.range(3))
        draft.define_view("large", "numbers", "SELECT id FROM {source} WHERE id > 1")
    old_snapshot = layer.snapshot()
    with layer.publish() as draft:
        draft.replace("numbers", spark.range(4))

    assert values(old_snapshot.read("large")) == [(2,)]
    layer.snapshot().register("now_")
    assert values(spark.sql("SELECT * FROM now_large")) == [(2,), (3,)]
    assert layer.superseded_folders(keep_versions=1) == old_snapshot.paths("numbers")
    assert layer.superseded_folders(keep_versions=2) == []


def test_version_increments_on_each_publish(layer):
    for expected in range(12):
        assert layer.version() == expected
        with layer.publish():
            pass


def test_write_conflict_fails_without_overwriting_concurrent_commit(layer):
    with pytest.raises(
        PublishError, match="another writer"
    ), layer.publish() as stale_draft:
        stale_draft.marks["writer"] = "slow"
        with layer.publish() as concurrent_draft:
            concurrent_draft.marks["writer"] = "fast"
    assert layer.snapshot().marks == {"writer": "fast"}


def test_append_resolves_columns_by_name_and_enforces_schema(spark, layer):
    with layer.publish() as draft:
        draft.replace("t", spark.sql("SELECT 1L AS a, 'x' AS b, 0.50 AS c"))
        draft.append("t", spark.sql("SELECT 'y' AS b, 2 AS a"))
    with pytest.raises(PublishError, match="no column d"), layer.publish() as draft:
        draft.append("t", spark.sql("SELECT 3 AS a, 4 AS d"))
    with pytest.raises(
        PublishError, match="cannot be represented"
    ), layer.publish() as draft:
        draft.append("t", spark.sql("SELECT 12.5 AS c"))
    with pytest.raises(
        PublishError, match="'u' does not exist"
    ), layer.publish() as draft:
        draft.append("u", spark.sql("SELECT 3 AS a"))

    assert values(layer.read("t")) == [(1, "x", 0.5), (2, "y", None)]
    with pytest.raises(TableError):
        layer.read("u")


def test_repeated_appends_are_compacted(spark, layer, monkeypatch):
    monkeypatch.setattr("caskledger.storage.layer.MERGE_AFTER_APPENDS", 3)
    for i in range(8):
        with layer.publish() as draft:
            appended_df = draft.create_or_append("t", spark.range(i, i + 1))
        assert values(appended_df) == [(i,)]
    assert values(layer.read("t")) == [(i,) for i in range(8)]
    assert len(layer.snapshot().paths("t")) == 4


def test_replace_partitions_overwrites_only_matching_partitions(spark, layer):
    def create_df(*rows):
        return spark.createDataFrame(list(rows), "day date, n int")

    january = date(2016, 1, 1)
    february = date(2016, 2, 1)
    with layer.publish() as draft:
        assert draft.replace("t", create_df(), partition_by="day").isEmpty()
        draft.append("t", create_df((january, 1), (february, 2), (None, 3)))
        draft.replace_partitions("t", create_df((february, 20), (None, 30)))
    assert values(layer.read("t")) == [(january, 1), (february, 20), (None, 30)]


def test_silver_and_gold_roll_back_independently_on_failed_refresh(spark, tmp_path):
    silver, gold = (Layer(spark, str(tmp_path / name)) for name in ("silver", "gold"))
    old_feeds = read_feeds(spark, write_tables(tmp_path / "one", retail_sales=[{}]))
    new_feeds = read_feeds(
        spark, write_tables(tmp_path / "two", retail_sales=[{}, {}], purchases=[{}])
    )

    def get_published_totals() -> tuple:
        return (
            silver.read("fact_sales").count(),
            gold.read("brand_pnl").first().total_qty_sold,
        )

    steps.transform(old_feeds, silver, gold)
    failing_df = new_feeds["purchases"].withColumn(
        "dollars", F.raise_error(F.lit("disk")).cast("int")
    )
    with pytest.raises(PublishError, match="layer 'silver'"):
        steps.transform(new_feeds | {"purchases": failing_df}, silver, gold)
    assert get_published_totals() == (1, 1)

    publish_silver(new_feeds, silver)
    incomplete_snapshot = silver.snapshot()
    del incomplete_snapshot.tables["dim_vendor"]
    with pytest.raises(PublishError, match="layer 'gold'"):
        publish_gold(incomplete_snapshot, gold)
    assert get_published_totals() == (2, 1)

    steps.transform(new_feeds, silver, gold)
    assert get_published_totals() == (2, 2)


def test_restart_reuses_silver_only_for_same_load(spark, tmp_path):
    silver, gold = (Layer(spark, str(tmp_path / name)) for name in ("silver", "gold"))
    feeds = read_feeds(spark, write_tables(tmp_path / "in", retail_sales=[{}]))

    def restart_and_get_versions(interrupted_load: str, restarted_load: str) -> tuple:
        publish_silver(feeds, silver, load=interrupted_load)
        steps.transform(feeds, silver, gold, load=restarted_load)
        return silver.version(), gold.snapshot().marks["silver_version"]

    assert restart_and_get_versions("monday", "monday") == (1, 1)
    assert restart_and_get_versions("tuesday", "wednesday") == (3, 3)


def test_scratch_uses_checkpoint_dir_and_releases_only_its_own_files(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "_run_folders", {})
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    (checkpoint_dir / "someone else's").write_text("keep")
    paths_before = set(checkpoint_dir.iterdir())
    file, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(checkpoint_dir)
    add_sorted_surrogate_key(spark.range(3), "key").collect()
    scratch.release_scratch()
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_scoped_scratch_is_deleted_on_exit_and_config_is_restored(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    conf_before = spark.conf.getAll
    outer_df = scratch.materialize_with_shuffle_cleanup(spark.range(3))
    with scratch.passing_scratch(spark):
        scoped_file = get_first_input_file(
            scratch.materialize_partitioned(
                spark.range(3).selectExpr("*", "1 x"), "id", 3
            )
        )
        assert scoped_file.exists()
    assert get_first_input_file(outer_df).exists() and not scoped_file.exists()
    assert spark.conf.getAll == conf_before


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(LedgerError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(session)
