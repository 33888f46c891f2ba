"""Catalog views that expose the star schema and reporting tiers to SQL in any session."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, posexplode

from salesloom.layers.refresh import TIERS, reporting_layers_refresh
from salesloom.operators.stack import stack
from salesloom.session import run_concurrently
from salesloom.sources.schema import CALENDAR_TABLE, STAR_TABLES
from salesloom.sources.star import Source, open_star
from salesloom.sources.store import TableStore
from salesloom.warehouse.calendar_days import calendar_days


def catalog_views_publish(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    database: str = "sales",
    as_of: date | None = None,
) -> DataFrame:
    """Publish the 12 tables and 17 reporting relations to a catalog database.

    Data is written under ``target``, and each view is repointed only after its write completes.
    Returns a data dictionary, read through the views, listing each column and its non-null count.
    """
    star = open_star(spark, source)
    store = TableStore(spark, target, database)
    tables = {name: star.table(table) for name, table in STAR_TABLES.items()}
    tables[CALENDAR_TABLE] = calendar_days(spark, star.calendar)
    run_concurrently(spark, lambda table: store.publish(*table), tables.items())
    reporting_layers_refresh(
        spark, star, target=store.root, database=database, as_of=as_of
    )
    relation_kinds = dict.fromkeys(tables, "table")
    relation_kinds |= {
        query.__name__: "view" for tier in TIERS.values() for query in tier
    }
    return stack(
        _build_data_dictionary(spark.table(store.view_name(name)), name, kind)
        for name, kind in relation_kinds.items()
    )


def _build_data_dictionary(df: DataFrame, name: str, kind: str) -> DataFrame:
    non_null_counts = df.agg(array(*map(count, df.columns)).alias("filled"))
    return non_null_counts.select(
        posexplode("filled").alias("place", "filled_rows")
    ).select(
        lit(name).alias("relation_name"),
        lit(kind).alias("relation_kind"),
        lit(df.columns)[col("place")].alias("column_name"),
        (col("place") + 1).alias("column_position"),
        "filled_rows",
    )
