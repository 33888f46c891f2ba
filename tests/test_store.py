"""Tests for table publishing and the shared scratch directory for intermediate results."""

from collections import defaultdict
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col, expr

from salesloom import Star, TableStore, release_scratch
from salesloom.plans.revenue import all_order_totals
from salesloom.sources import scratch
from salesloom.sources.schema import ORDERS
from salesloom.sources.scratch import materialized, get_shared_folder


def test_table_can_be_replaced_by_query_on_itself(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    original_df = store.publish("numbers", spark.range(5))
    store.publish("numbers", store.read("numbers").filter("id > 2"))
    assert store.read("numbers").count() == 2
    assert original_df.count() == 5


def test_failed_write_preserves_previous_version_and_next_write_succeeds(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    store.publish("numbers", spark.range(5))
    failing_df = spark.range(80, numPartitions=8).filter(
        assert_true(col("id") < 79).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        store.publish("numbers", failing_df)
    assert store.read("numbers").count() == 5
    assert store.superseded("numbers") == []
    store.publish("numbers", spark.range(7))
    assert store.read("numbers").count() == 7
    assert [Path(path).name for path in store.superseded("numbers")] == [
        "v000000001",
        "v000000002",
    ]


def test_version_without_success_marker_is_ignored(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.publish("numbers", spark.range(5))
    Path(store.location("numbers"), "_SUCCESS").unlink()
    assert store.names() == []
    with pytest.raises(FileNotFoundError):
        store.read("numbers")


def test_empty_table_preserves_schema_and_is_queryable_as_view(spark, tmp_path):
    TableStore(spark, tmp_path).publish("nothing", spark.range(0))
    reopened_store = TableStore(spark.newSession(), tmp_path)
    reopened_store.create_views()
    assert reopened_store.exists("nothing") and not reopened_store.has_rows("nothing")
    assert reopened_store.spark.sql("select id from nothing").collect() == []


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = materialized(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def session_without_shared_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder(master))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(get_shared_folder(session_without_shared_folder("local[2]"))).is_dir()


def test_star_without_source_dir_raises_with_missing_table_name(spark):
    with pytest.raises(ValueError, match="fact_returns"):
        Star(spark).returns.count()


def test_invalid_warehouse_path_raises_file_not_found(spark, small_sample, tmp_path):
    with pytest.raises(FileNotFoundError):
        Star(spark, small_sample).with_warehouse(str(tmp_path))


def test_replacing_table_invalidates_derived_results(spark, small_sample):
    star = Star(spark, small_sample).with_materialized(all_order_totals)
    assert star.latest_order_date is not None
    no_orders_star = star.with_stored({ORDERS.name: star.orders.limit(0)})
    assert (
        no_orders_star.latest_order_date is None
        and all_order_totals(no_orders_star).isEmpty()
    )


def test_read_in_order_preserves_sort_order(spark, tmp_path):
    sorted_df = spark.range(0, -9000, -1, numPartitions=7)
    store = TableStore(spark, tmp_path)
    # Pad later files so a plain read would reorder rows: Spark reads the largest files first.
    store.publish(
        "report", sorted_df.withColumn("filler", expr("repeat(id, -id div 500)"))
    )
    assert [row.id for row in store.read_in_order("report").collect()] == list(
        range(0, -9000, -1)
    )


def test_release_scratch_removes_only_intermediate_tables(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_MATERIALIZED", defaultdict(list))
    intermediate_df = materialized(spark.range(5))
    published_df = TableStore(spark).publish("numbers", intermediate_df)
    scratch_dir = Path(intermediate_df.inputFiles()[0].removeprefix("file://")).parent
    assert scratch_dir.exists()
    release_scratch(spark)
    assert not scratch_dir.exists() and published_df.count() == 5
