"""Roll amounts up a parent-child hierarchy of any depth by pointer jumping.

Each node holds a pointer to one ancestor, and each iteration doubles the distance it spans. A depth
of n takes about log2(n) iterations, each with one row per node. Ancestor lists are never built.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    least,
    struct,
    when,
    zeroifnull,
)

from salesloom.operators.joins import join_summary
from salesloom.sources.scratch import materialized


def roll_up(nodes: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Return each node's ``root``, ``depth`` and subtree sums of ``amount_cols``.

    ``nodes`` has one row per ``node``, with its ``parent`` (null for a root) and its own non-null
    amounts. ``root`` and ``depth`` are null if the ancestor path hits a missing parent or a cycle.
    The subtree of a node in a cycle includes every node that leads into that cycle.
    """
    is_root = F.col("parent").isNull()
    initial = materialized(
        nodes.select(
            "node",
            F.col("parent").alias("pointer"),
            when(is_root, F.col("node")).alias("root"),
            when(is_root, 0).otherwise(1).alias("depth"),
            F.col("node").alias("lowest_passed"),
            *amount_cols,
        )
    )
    state, hops, target_count = initial, 1, None
    while True:
        state = materialized(_jump_pointers(state, amount_cols))
        hops = 2 * hops
        prev_count = target_count
        target_count = state.agg(count_distinct("pointer")).first()[0]
        # Once the set of pointer targets stops shrinking, it contains exactly the nodes in cycles.
        if target_count == 0 or (target_count == prev_count and hops >= target_count):
            break
    cycle_sums = _compute_cycle_sums(state, initial, amount_cols)
    return state.join(cycle_sums, "node", "left").select(
        "node",
        "root",
        when(F.col("root").isNotNull(), F.col("depth")).alias("depth"),
        *(coalesce(f"loop.{col}", col).alias(col) for col in amount_cols),
    )


def _sum_by_key(
    df: DataFrame, key: str, amount_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Sum ``amount_cols`` by ``key`` into the fields of the struct column ``output_col``."""
    sums = struct(*(F.sum(col).alias(col) for col in amount_cols))
    return df.groupBy(key).agg(sums.alias(output_col))


def _jump_pointers(state: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Advance each node's pointer and add the sums of the nodes that point to that node."""
    target = struct("pointer", "root", "depth", "lowest_passed").alias("target")
    targets = state.select(F.col("node").alias("pointer"), target)
    incoming = _sum_by_key(state, "pointer", amount_cols, "below").withColumnRenamed(
        "pointer", "node"
    )
    return (
        state.join(targets, "pointer", "left")
        .join(incoming, "node", "left")
        .select(
            "node",
            "target.pointer",
            coalesce("root", "target.root").alias("root"),
            (F.col("depth") + zeroifnull("target.depth")).alias("depth"),
            least("lowest_passed", "target.lowest_passed").alias("lowest_passed"),
            *(
                (F.col(col) + zeroifnull(f"below.{col}")).alias(col)
                for col in amount_cols
            ),
        )
    )


def _compute_cycle_sums(
    state: DataFrame, initial: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Recompute the sums for nodes in cycles, where pointer jumping overcounts amounts.

    The minimum visited node is the same for every node in a cycle, so it serves as the cycle id.
    """
    node_amounts = state.select("node", "pointer").join(
        initial.select("node", *amount_cols), "node"
    )
    cycle_nodes = (
        _sum_by_key(node_amounts, "pointer", amount_cols, "caught")
        .select(F.col("pointer").alias("node"), "caught.*")
        .join(state.select("node", "lowest_passed"), "node")
    )
    cycle_sums = _sum_by_key(cycle_nodes, "lowest_passed", amount_cols, "loop")
    return join_summary(cycle_nodes, cycle_sums, "lowest_passed").select("node", "loop")
