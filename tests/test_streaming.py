"""The streams give the same tables however the input is split and wherever they are stopped."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from salesloom.definitions import get_sql_definition
from salesloom.sources.schema import (
    CATEGORIES,
    CUSTOMERS,
    ENTRIES,
    LINES,
    ORDERS,
    PRODUCTS,
    REGIONS,
    REPS,
)
from salesloom.streaming import tables
from salesloom.streaming.entries import landed_entries, stream_entries_ingest
from salesloom.streaming.order_status import order_statuses, stream_order_status
from salesloom.streaming.sales import stream_summary_sales
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql
from tests.support.tables import add_file, write_star


def source_in_three_files(folder: Path, table) -> tuple[str, list[dict]]:
    """A source that has the first two files of ``table``, and the rows of the third."""
    rows = generate_edge_case_tables(seed=2)
    first, second, third = (rows[table][start::3] for start in range(3))
    source = write_star(folder, {**rows, table: first})
    add_file(source, table, second)
    return source, third


@pytest.mark.parametrize("is_marked", [True, False], ids=["after", "during"])
@pytest.mark.parametrize(
    ("stream", "table", "stop_at"),
    [
        (stream_entries_ingest, ENTRIES, "landed_entries/batch"),
        (stream_entries_ingest, ENTRIES, "landed_entries/compacted"),
        (stream_entries_ingest, ENTRIES, "hourly_entry_counts/batch"),
        (stream_order_status, ENTRIES, "order_statuses/batch"),
        (stream_order_status, ENTRIES, "order_statuses/compacted"),
        (stream_summary_sales, LINES, "early_lines/batch"),
        (stream_summary_sales, LINES, "sales_postings/batch"),
        (stream_summary_sales, LINES, "current_sales_summary/batch"),
    ],
)
def test_a_stop_at_any_write_loses_and_doubles_nothing(
    spark, tmp_path, monkeypatch, stream, table, stop_at, is_marked
):
    source, late_rows = source_in_three_files(tmp_path / "source", table)
    options = {"target": str(tmp_path / "target"), "files_per_batch": 1}
    monkeypatch.setattr(tables, "FAN_IN", 2)
    write = tables.write_with_marker

    def write_and_stop(rows, folder):
        write(rows, folder)
        if f"{stop_at}000000001" in folder:
            if not is_marked:
                Path(folder, "_SUCCESS").unlink()
            raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_with_marker", write_and_stop)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            stream(spark, source, **options)
    add_file(source, table, late_rows)
    assert_matches_sql(
        stream(spark, source, **options), get_sql_definition(stream.__name__), source
    )


def test_each_entry_lands_once_even_if_a_whole_file_is_replayed(spark, tmp_path):
    source, late_rows = source_in_three_files(tmp_path / "source", ENTRIES)
    target = str(tmp_path / "target")
    for _ in range(2):
        add_file(source, ENTRIES, late_rows)
        counts = stream_entries_ingest(spark, source, target=target)
    assert_matches_sql(counts, get_sql_definition("stream_entries_ingest"), source)
    landed = landed_entries(spark, target).read()
    assert_matches_sql(landed, "select distinct * from stg_order_entries", source)


def test_an_old_entry_keeps_the_status_and_a_batch_writes_only_its_own_orders(
    spark, tmp_path
):
    closed = {
        "entry_id": 2,
        "order_id": 1,
        "entered_at": "2026-12-02",
        "status": " Closed",
    }
    source = write_star(tmp_path / "source", {ENTRIES: [closed, {"order_id": 2}]})
    target = str(tmp_path / "target")
    stream_order_status(spark, source, target=target)
    add_file(
        source, ENTRIES, [{"entry_id": 3, "order_id": 1, "entered_at": "2026-12-01"}]
    )
    first, second = (
        stream_order_status(spark, source, target=target).sort("order_id").collect()
    )
    assert (first.status, first.is_open, first.first_entered_at.day) == (
        "Closed",
        False,
        1,
    )
    assert (second.order_id, second.status, second.is_open) == (2, "Pending", True)
    newest = f"{order_statuses(spark, target).folder}/batch000000001-000000000"
    assert spark.read.parquet(newest).count() == 1


def folders_read(rows) -> list[str]:
    return sorted(
        {Path(file).parent.name.partition("-")[0] for file in rows.inputFiles()}
    )


def test_dozens_of_batches_leave_few_folders_to_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FAN_IN", 3)
    entries = generate_edge_case_tables(seed=2)[ENTRIES]
    source = write_star(tmp_path / "source", {ENTRIES: entries[::31]})
    for start in range(1, 31):
        add_file(source, ENTRIES, entries[start::31])
    statuses = stream_order_status(
        spark, source, target=str(tmp_path), files_per_batch=1
    )
    assert_matches_sql(statuses, get_sql_definition("stream_order_status"), source)
    assert folders_read(statuses) == [
        "batch000000030",
        "compacted000000026",
        "compacted000000029",
    ]


@pytest.mark.parametrize(
    ("kind", "rows", "needed"),
    [
        (
            partial(tables.AppendedTable, key="id"),
            range(7),
            {"compacted3", "compacted5", "batch6"},
        ),
        (tables.ReplacedTable, [6], {"batch5", "batch6"}),
    ],
)
def test_a_folder_is_superseded_once_no_reader_or_retry_needs_it(
    spark, tmp_path, monkeypatch, kind, rows, needed
):
    monkeypatch.setattr(tables, "FAN_IN", 2)
    table = kind(spark, str(tmp_path), "id bigint")
    for batch in range(7):
        table.write(batch, spark.range(batch, batch + 1, numPartitions=1))
    assert sorted(row.id for row in table.read().collect()) == list(rows)
    left = (
        path.name for path in tmp_path.iterdir() if str(path) not in table.superseded()
    )
    assert {name.replace("0", "").rstrip("-") for name in left} == needed


def test_a_line_that_precedes_its_order_is_counted_once_when_that_arrives(
    spark, tmp_path
):
    line = {"unit_price": 100, "discount": 0}
    known = dict.fromkeys(
        [REGIONS, CATEGORIES, REPS, CUSTOMERS, PRODUCTS, ORDERS], [{}]
    )
    lines = [line, {**line, "line_item_id": 2, "order_id": 2}]
    source = write_star(tmp_path / "source", {**known, LINES: lines})

    def totals() -> tuple:
        summary = stream_summary_sales(spark, source, target=str(tmp_path / "target"))
        return summary.select("total_revenue", "order_count").first()

    assert totals() == (100, 1)
    for _ in range(2):
        add_file(source, ORDERS, [{"order_id": 2}])
        assert totals() == (200, 2)


def test_a_run_without_new_files_writes_nothing(spark, tmp_path, awkward):
    stream_summary_sales(spark, awkward, target=str(tmp_path))
    written = set(tmp_path.glob("*/batch*"))
    again = stream_summary_sales(spark, awkward, target=str(tmp_path))
    assert set(tmp_path.glob("*/batch*")) == written
    assert_matches_sql(again, get_sql_definition("summary_sales"), awkward)


def test_a_continuous_run_picks_up_new_files_until_it_is_stopped(spark, tmp_path):
    source = write_star(tmp_path / "source", {ENTRIES: [{"order_id": 1}]})
    target = str(tmp_path / "target")

    def wait_for_orders(count: int) -> None:
        deadline = time.monotonic() + 120
        while order_statuses(spark, target).read().count() < count:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        run = pool.submit(
            stream_order_status, spark, source, target=target, every="1 second"
        )
        try:
            wait_for_orders(1)
            add_file(source, ENTRIES, [{"entry_id": 2, "order_id": 2}])
            wait_for_orders(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert run.result().count() == 2
