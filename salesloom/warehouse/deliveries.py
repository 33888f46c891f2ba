"""Incrementally load the order feed. A delivery is the batch of entries received on one day.

Each run stages the new entries and a planned load log before modifying the fact tables, then
publishes the load log last. If a run is interrupted, the next one can resume from the staged data
and log the same counts that the interrupted run would have logged.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
)

from salesloom.operators.joins import with_match_flag
from salesloom.session import run_concurrently
from salesloom.sources.schema import ENTRIES, LINES, ORDERS, Table
from salesloom.sources.star import Source, Star, open_star
from salesloom.sources.store import TableStore
from salesloom.warehouse.staging import (
    RECENCY,
    REJECTED_TABLE,
    accepted_entries,
    checked_entries,
    merge_entries,
    merged_entries,
    rejected_entries,
)

LOG_TABLE = "feed_load_log"
PLANNED_LOG_TABLE = "feed_load_log_planned"
LOADING_TABLE = f"{ENTRIES.name}_loading"

_FACTS = {"orders": ORDERS, "lines": LINES}


def feed_incremental_load(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    last_delivery: date | None = None,
) -> DataFrame:
    """Upsert deliveries missing from the load log under ``target`` and return the full log.

    For each delivery, the log counts total and rejected entries, plus orders and lines by outcome:
    inserted, replaced, or stale (an earlier delivery contained a newer entry). Logged deliveries
    can safely be removed from the feed. All new deliveries are processed in a single pass.
    """
    star = open_star(spark, source)
    store = TableStore(spark, target)
    if _was_interrupted(store):
        _apply_load_plan(star, store)
    entries = star.entries.withColumn("delivery_date", _delivery_date())
    if last_delivery is not None:
        entries = entries.filter(col("delivery_date") <= last_delivery)
    entries = _filter_unlogged_deliveries(entries, store)
    if not (store.exists(LOG_TABLE) and entries.isEmpty()):
        _plan_load(star.with_stored({ENTRIES.name: entries}), store)
        _apply_load_plan(star, store)
    return store.read(LOG_TABLE)


def _delivery_date() -> Column:
    return col("received_at").cast("date").alias("delivery_date")


def _filter_unlogged_deliveries(df: DataFrame, store: TableStore) -> DataFrame:
    if not store.exists(LOG_TABLE):
        return df
    return df.join(store.read(LOG_TABLE), "delivery_date", "left_anti")


def _was_interrupted(store: TableStore) -> bool:
    has_plan = store.exists(PLANNED_LOG_TABLE)
    return (
        has_plan
        and not _filter_unlogged_deliveries(
            store.read(PLANNED_LOG_TABLE), store
        ).isEmpty()
    )


def _with_stored_facts(star: Star, store: TableStore) -> Star:
    names = (table.name for table in _FACTS.values())
    return star.with_stored(
        {name: store.read(name) for name in names if store.exists(name)}
    )


def _plan_load(star: Star, store: TableStore) -> None:
    staged = store.publish(LOADING_TABLE, checked_entries(star))
    log = staged.groupBy(_delivery_date()).agg(
        count("*").alias("entry_count"), count("reject_reason").alias("rejected_count")
    )
    star = _with_stored_facts(star, store)
    for prefix, table in _FACTS.items():
        log = log.join(
            _count_upsert_outcomes(prefix, table, staged, star, store),
            "delivery_date",
            "left",
        )
    if store.exists(LOG_TABLE):
        log = store.read(LOG_TABLE).unionByName(log)
    store.publish(PLANNED_LOG_TABLE, log.fillna(0))


def _count_upsert_outcomes(
    prefix: str, table: Table, staged: DataFrame, star: Star, store: TableStore
) -> DataFrame:
    """Count a fact table's inserted, replaced and stale keys for each delivery."""
    candidates = accepted_entries(staged).groupBy(table.key, _delivery_date())
    recency = struct(*RECENCY)
    # Entries merged by previous runs have a null delivery date, so they sort first.
    merged = merged_entries(table, star, store).select(
        table.key, recency.alias("entry")
    )
    window = Window.partitionBy(table.key).orderBy(asc_nulls_first("delivery_date"))
    upserts = (
        candidates.agg(F.max(recency).alias("entry"))
        .unionByName(merged, allowMissingColumns=True)
        .withColumn(
            "held",
            F.max("entry").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(col("delivery_date").isNotNull())
    )
    upserts = with_match_flag(
        upserts, table.key, star.table(table).select(table.key), "is_stored"
    )
    is_stale = coalesce(col("held") > col("entry"), lit(False))
    is_new = col("held").isNull() & ~col("is_stored")
    return upserts.groupBy("delivery_date").agg(
        count_if(is_new).alias(f"{prefix}_inserted"),
        count_if(~is_new & ~is_stale).alias(f"{prefix}_replaced"),
        count_if(is_stale).alias(f"{prefix}_stale"),
    )


def _apply_load_plan(star: Star, store: TableStore) -> None:
    """Apply the staged entries and publish the load log. Every write is idempotent."""
    star, staged = _with_stored_facts(star, store), store.read(LOADING_TABLE)
    rejected = rejected_entries(staged)
    if store.exists(REJECTED_TABLE):
        previously_rejected = store.read(REJECTED_TABLE).join(
            rejected, "entry_id", "left_anti"
        )
        rejected = rejected.unionByName(previously_rejected)
    store.publish(REJECTED_TABLE, rejected)
    facts = _FACTS.values()
    run_concurrently(
        star.spark, lambda fact: merge_entries(fact, star, staged, store), facts
    )
    store.publish(LOG_TABLE, store.read(PLANNED_LOG_TABLE))
