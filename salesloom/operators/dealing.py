"""Assign rows to the members of another table without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from salesloom.operators.ordering import with_row_numbers


def assign_round_robin(
    df: DataFrame, index: Column, members: DataFrame, key: str, share: float = 1.0
) -> DataFrame:
    """Join each row to the member at position ``index``. Return no rows if ``members`` is empty.

    Members are sorted by ascending ``key``; ``index`` is zero-based and wraps around. Consecutive
    indices distribute rows evenly, and random indices distribute them randomly. If ``share`` is
    below 1, only that fraction of the members is eligible, and the highest keys get no rows.
    """
    num_eligible = max(1, round(members.count() * share))
    indexed_members = with_row_numbers(members, key, "_seat")
    indexed_rows = df.withColumn("_seat", pmod(index, lit(num_eligible)) + 1)
    return indexed_rows.join(indexed_members, "_seat").drop("_seat")
