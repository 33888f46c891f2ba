"""The star schema as lazy DataFrames: the one input that every job takes."""

from __future__ import annotations

import copy
import inspect
from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import cached_property, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, date_add

from salesloom.functions.dates import STANDARD_CALENDAR, Calendar, date_literal
from salesloom.functions.money import LINE_AMOUNT_COLUMNS, with_line_amounts
from salesloom.session import run_concurrently
from salesloom.sources import schema
from salesloom.sources.schema import Table
from salesloom.sources.scratch import get_compression_codec, materialized
from salesloom.sources.store import TableStore


def _table_property(table: Table) -> property:
    return property(
        lambda star: star.table(table), doc=f"The rows of ``{table.name}``."
    )


class Star:
    """The tables in ``folder``, each a Parquet file or folder named ``<table>.parquet``.

    ``stored`` supplies DataFrames by name. They take the place of a table in the folder, or of a
    derived relation that would otherwise be computed. A table's files are listed when it is first
    used, so all jobs that share a ``Star`` see the same input.
    """

    regions = _table_property(schema.REGIONS)
    categories = _table_property(schema.CATEGORIES)
    reps = _table_property(schema.REPS)
    customers = _table_property(schema.CUSTOMERS)
    products = _table_property(schema.PRODUCTS)
    orders = _table_property(schema.ORDERS)
    returns = _table_property(schema.RETURNS)
    quotas = _table_property(schema.QUOTAS)
    assignments = _table_property(schema.ASSIGNMENTS)
    promotions = _table_property(schema.PROMOTIONS)
    entries = _table_property(schema.ENTRIES)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        stored: Mapping[str, DataFrame] | None = None,
        calendar: Calendar = STANDARD_CALENDAR,
    ):
        self.spark = spark
        self.folder = folder
        self.stored = dict(stored or {})
        self.calendar = calendar
        self._opened: dict[str, DataFrame] = {}

    def path(self, table: Table) -> str:
        """Where the files of a table lie."""
        if self.folder is None:
            raise ValueError(
                f"{table.name} was not supplied, and there is no folder to read"
            )
        return f"{str(self.folder).rstrip('/')}/{table.name}.parquet"

    def table(self, table: Table) -> DataFrame:
        """The rows of a table, with its declared columns."""
        if table.name in self.stored:
            return self.stored[table.name].select(*table.columns)
        if table.name not in self._opened:
            rows = self.spark.read.schema(table.ddl).parquet(self.path(table))
            self._opened.setdefault(table.name, rows)
        return self._opened[table.name]

    @property
    def lines(self) -> DataFrame:
        """The order lines and their ``LINE_AMOUNTS``: read where they are stored, else computed."""
        return self.lines_through(lambda lines: lines)

    @property
    def lines_as_stored(self) -> DataFrame:
        """The order lines, with ``LINE_AMOUNTS`` only where those are stored."""
        stored = self.stored.get(schema.LINES.name)
        if stored is not None and set(LINE_AMOUNT_COLUMNS) <= set(stored.columns):
            return stored.select(*schema.LINES.columns, *LINE_AMOUNT_COLUMNS)
        return self.table(schema.LINES)

    def lines_through(self, steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``lines`` after joins or sorts that keep their columns.

        Amounts that are not stored are computed last, so they take no room in the shuffles.
        """
        return with_line_amounts(steps(self.lines_as_stored))

    def relisted(self) -> Star:
        """The same source, with the files of its folder listed anew."""
        return Star(self.spark, self.folder, stored=self.stored, calendar=self.calendar)

    def view(self, query: Query) -> DataFrame:
        """The stored result of a query if there is one, else its plan over this star."""
        stored = self.stored.get(query.__name__)
        return query(self.spark, self) if stored is None else stored

    def with_stored(self, relations: Mapping[str, DataFrame]) -> Star:
        """The same input, with some tables or derived relations taken from ``relations``.

        Replacing a source table forgets whatever had been derived from the old ones.
        """
        star, kept = copy.copy(self), self.stored
        if relations.keys() & schema.SOURCE_TABLES.keys():
            kept = {
                name: rows
                for name, rows in kept.items()
                if name in schema.SOURCE_TABLES
            }
            vars(star).pop("latest_order_date", None)
        star.stored = {**kept, **relations}
        return star

    def with_warehouse(self, root: str) -> Star:
        """The same input, with every table that is published under ``root`` read from there."""
        store = TableStore(self.spark, root)
        published = {
            name: store.read(name) for name in schema.STAR_TABLES if store.exists(name)
        }
        if not published:
            raise FileNotFoundError(
                f"no table of the star has been published under {root}"
            )
        return self.with_stored(published)

    def with_materialized(self, *plans: Plan) -> Star:
        """The same input, with some ``reusable`` relations computed now, once for all readers."""
        missing = {
            plan.__name__: plan for plan in plans if plan.__name__ not in self.stored
        }
        codec = get_compression_codec(self.spark)
        results = run_concurrently(
            self.spark, lambda plan: materialized(plan(self), codec), missing.values()
        )
        return self.with_stored(dict(zip(missing, results)))

    @cached_property
    def latest_order_date(self) -> date | None:
        """The date of the newest order, or ``None`` without orders. Scans one column, once."""
        return self.orders.agg(F.max("order_date")).first()[0]

    def last_reported_day(self, as_of: date | None) -> date | None:
        """The day before ``as_of``, by default the day of the newest order.

        No job reads the clock, so a report can be run again later with the same result.
        """
        return self.latest_order_date if as_of is None else as_of - timedelta(days=1)

    def cutoff(self, as_of: date | None, months: int) -> Column:
        """The first day of the ``months`` calendar months that lead up to ``as_of``."""
        return add_months(
            date_add(date_literal(self.last_reported_day(as_of)), 1), -months
        )


Source = str | Star
Query = Callable[[SparkSession, Source], DataFrame]
Plan = Callable[[Star], DataFrame]


def open_star(spark: SparkSession, source: Source) -> Star:
    """Accept either the folder that holds the tables or a ``Star`` that is already set up."""
    return source if isinstance(source, Star) else Star(spark, source)


def run_as_of(query: Query, star: Star, as_of: date | None) -> DataFrame:
    """Run a query, and give it the report date if it takes one."""
    is_dated = "as_of" in inspect.signature(query).parameters
    return query(star.spark, star, as_of=as_of) if is_dated else query(star.spark, star)


def reusable(plan: Plan) -> Plan:
    """Mark an intermediate relation that a job may compute once and store under its name."""

    @wraps(plan)
    def stored_or_planned(star: Star) -> DataFrame:
        stored = star.stored.get(plan.__name__)
        return plan(star) if stored is None else stored

    return stored_or_planned
