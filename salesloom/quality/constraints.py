"""Data quality checks for schema constraints. Results include constraints with no violations."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull, isnull, lit, when

from salesloom.operators.partitions import count_row_occurrences
from salesloom.operators.stack import numbered, stack, tally
from salesloom.sources.schema import CALENDAR_TABLE, STAR_TABLES, Field, Table
from salesloom.sources.star import Source, Star, open_star

# Maps output column names to aggregate SQL expressions.
MetricExprs = dict[str, str]


def dq_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate values and surplus rows for each primary and business key."""
    star = open_star(spark, source)
    primary_keys = [(table, (table.key,)) for table in STAR_TABLES.values()]
    business_keys = [
        (table, table.business_key)
        for table in STAR_TABLES.values()
        if table.business_key
    ]
    # Normalize each kind of key to one type so all keys of that kind can be counted together.
    primary_values = numbered(
        star.table(table).select(*key).toDF("value") for table, key in primary_keys
    )
    business_values = numbered(
        (
            star.table(table).select(array(*key).alias("value"))
            for table, key in business_keys
        ),
        start=len(primary_keys),
    )
    key_counts = stack(
        count_row_occurrences(df).drop("value")
        for df in (primary_values, business_values)
    )
    labels = [
        {"table_name": table.name, "key_columns": ",".join(key)}
        for table, key in primary_keys + business_keys
    ]
    metrics = {"duplicate_values": lit(1), "surplus_rows": col("count") - 1}
    return tally(key_counts.filter(col("count") > 1), labels, metrics)


def dq_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count non-null and orphaned references for each foreign key.

    An invalid parent row still counts as a match, so violations do not cascade.
    """
    star = open_star(spark, source)
    date_range = f"date '{star.calendar.first_day}' and date '{star.calendar.last_day}'"
    date_key_results = _profile_columns(
        star,
        lambda field: field.parent == CALENDAR_TABLE,
        lambda field: _violation_metrics(field, f"{field.name} between {date_range}"),
    )
    return date_key_results.unionByName(_count_orphaned_foreign_keys(star))


def dq_check_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Count checked rows and violations for each amount, quantity, discount and tier constraint."""
    return _profile_columns(
        open_star(spark, source),
        lambda field: field.check is not None,
        lambda field: _violation_metrics(field, field.check),
    )


def dq_null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report each column's null count and whether the schema requires a value."""
    return _profile_columns(
        open_star(spark, source),
        lambda field: True,
        lambda field: {
            "is_required": str(field.required),
            **_null_metrics(field, "null_count"),
        },
    )


def dq_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Report each column default and the number of nulls a load would fill with it."""
    return _profile_columns(
        open_star(spark, source),
        lambda field: field.default is not None,
        lambda field: {
            "default_value": f"string({field.default!r})",
            **_null_metrics(field, "defaulted_rows"),
        },
    )


def dq_text_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Report each text column's length limit, maximum observed length and violation count."""
    return _profile_columns(
        open_star(spark, source),
        lambda field: field.max_length is not None,
        lambda field: {
            "max_length": str(field.max_length),
            "longest": f"max(length({field.name}))",
            **_violation_metrics(field, f"length({field.name}) <= {field.max_length}"),
        },
    )


def _violation_metrics(field: Field, constraint: str) -> MetricExprs:
    return {
        "checked_rows": f"count({field.name})",
        "violations": f"count_if(not ({constraint}))",
    }


def _null_metrics(field: Field, metric_name: str) -> MetricExprs:
    return {"row_count": "count(*)", metric_name: f"count(*) - count({field.name})"}


def _profile_columns(
    star: Star,
    predicate: Callable[[Field], bool],
    get_metrics: Callable[[Field], MetricExprs],
) -> DataFrame:
    """Return one row of metrics per column matching ``predicate``, scanning each table once."""

    def build_struct(table: Table, field: Field) -> str:
        metrics = ", ".join(
            f"{expr} as {name}" for name, expr in get_metrics(field).items()
        )
        return f"struct('{table.name}' as table_name, '{field.name}' as column_name, {metrics})"

    def profile_tables() -> Iterator[DataFrame]:
        for table in STAR_TABLES.values():
            if structs := ", ".join(
                build_struct(table, field) for field in table.fields if predicate(field)
            ):
                yield star.table(table).selectExpr(f"array({structs}) as findings")

    return stack(profile_tables()).select(inline("findings"))


def _count_orphaned_foreign_keys(star: Star) -> DataFrame:
    """Count orphaned rows by pre-aggregating per key value, then joining all parent keys once."""
    foreign_keys = [
        (table, field)
        for table in STAR_TABLES.values()
        for field in table.fields
        if field.parent in STAR_TABLES
    ]
    parents = sorted({field.parent for _, field in foreign_keys})

    def select_ids(table: Table, column: str, parent: str) -> DataFrame:
        return (
            star.table(table)
            .select(lit(parents.index(parent)), column)
            .toDF("parent", "id")
        )

    referenced_ids = numbered(
        select_ids(table, field.name, field.parent) for table, field in foreign_keys
    )
    parent_ids = stack(
        select_ids(STAR_TABLES[name], STAR_TABLES[name].key, name) for name in parents
    )
    reference_counts = (
        referenced_ids.filter(isnotnull("id"))
        .groupBy("part", "parent", "id")
        .count()
        .join(parent_ids.withColumn("found", lit(True)), ["parent", "id"], "left")
    )
    row_count = col("count")
    metrics = {
        "checked_rows": row_count,
        "violations": when(isnull("found"), row_count),
    }
    labels = [
        {"table_name": table.name, "column_name": field.name}
        for table, field in foreign_keys
    ]
    return tally(reference_counts, labels, metrics)
