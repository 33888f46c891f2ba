"""Tests for generic operators against brute-force results, with skewed keys, ties and nulls."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from salesloom.operators.components import connected_components
from salesloom.operators.copies import find_duplicates
from salesloom.operators.dealing import assign_round_robin
from salesloom.operators.hierarchy import roll_up
from salesloom.operators.joins import replicate_rows, in_key_range
from salesloom.operators.ordering import (
    Slices,
    with_rank,
    with_row_numbers,
    with_running_sum,
)
from salesloom.operators.periods import (
    join_effective_periods,
    find_overlapping_periods,
    sum_over_periods,
    build_timeline,
)
from salesloom.operators.versions import build_version_history
from tests.support.compare import assert_same_rows

DATED_SCHEMA = "id long, key long, day date, amount long"
PERIODS_SCHEMA = "id long, key long, first_day date, last_day date, value long"


@pytest.fixture
def rng() -> random.Random:
    return random.Random(5)


def day(offset: int) -> date:
    return date(2024, 2, 20) + timedelta(days=offset)


def random_skewed_key(rng: random.Random) -> int:
    return 0 if rng.random() < 0.4 else rng.randrange(1, 30)


@pytest.fixture
def dated(rng) -> list[tuple]:
    amounts = (None, -3, 1, 8)
    return [
        (n, random_skewed_key(rng), day(rng.randrange(20)), rng.choice(amounts))
        for n in range(300)
    ]


@pytest.fixture
def periods(rng) -> list[tuple]:
    starts = [rng.randrange(-3, 22) for _ in range(90)]
    return [
        (
            n,
            random_skewed_key(rng),
            day(start),
            day(start + rng.randrange(-3, 7)),
            rng.randrange(3),
        )
        for n, start in enumerate(starts)
    ]


@pytest.fixture
def open_periods(periods) -> list[tuple]:
    return [
        (n, key, start, end if n % 5 else None, value)
        for n, key, start, end, value in periods
    ]


def holds(period: tuple, key: int, dt: date) -> bool:
    return period[1] == key and period[2] <= dt <= (period[3] or date.max)


def sum_or_none(amounts):
    non_null = [amount for amount in amounts if amount is not None]
    return sum(non_null) if non_null else None


def test_sum_over_periods(spark, dated, periods):
    expected = [
        (
            *period,
            sum(amount or 0 for _, key, dt, amount in dated if holds(period, key, dt)),
        )
        for period in periods
    ]
    dfs = spark.createDataFrame(periods, PERIODS_SCHEMA), spark.createDataFrame(
        dated, DATED_SCHEMA
    )
    assert_same_rows(sum_over_periods(*dfs, "key", ["amount"]).collect(), expected)


def test_join_effective_periods(spark, dated, open_periods):
    expected = Counter()
    for row_id, key, dt, _ in dated:
        values = [period[4] for period in open_periods if holds(period, key, dt)]
        expected.update((row_id, value) for value in values or [None])
    dfs = spark.createDataFrame(dated, DATED_SCHEMA), spark.createDataFrame(
        open_periods, PERIODS_SCHEMA
    )
    actual = Counter()
    for row in join_effective_periods(*dfs, "key", "value").collect():
        actual[row.id, row.value] += row.period_count or 1
    assert actual == expected


def test_build_timeline(spark, open_periods):
    def get_effective_value(key: int, dt: date) -> int | None:
        candidates = [(p[2], p[0], p[4]) for p in open_periods if holds(p, key, dt)]
        return max(candidates)[2] if candidates else None

    expected = []
    days = [day(offset) for offset in range(-5, 40)]
    for key in range(30):
        for value, run in groupby(days, lambda dt: get_effective_value(key, dt)):
            run = list(run)
            if value is not None:
                expected.append(
                    (key, value, run[0], None if run[-1] == days[-1] else run[-1])
                )
    df = spark.createDataFrame(open_periods, PERIODS_SCHEMA)
    assert_same_rows(
        build_timeline(df, "key", "value", ["first_day", "id"]).collect(), expected
    )


def test_version_history_within_and_across_days(spark, rng):
    timestamps = [
        None,
        *(datetime(2024, 3, 28) + timedelta(hours=5 * step) for step in range(40)),
    ]
    updates, expected = [], []
    for key in range(1, 12):
        key_updates = [
            (key, ts, rng.choice([1, 1, None]))
            for ts in timestamps
            if rng.randrange(key) == 0
        ]
        changes = [
            next(run) for _, run in groupby(key_updates, lambda update: update[2])
        ]
        valid_to = [change[1] for change in changes[1:]] + [None]
        expected += [
            (key, n + 1, state, ts, valid_to[n])
            for n, (_, ts, state) in enumerate(changes)
        ]
        updates += key_updates
    df = spark.createDataFrame(
        updates, "key long, valid_from timestamp_ntz, state long"
    )
    assert_same_rows(build_version_history(df, "key").collect(), expected)


def test_replicate_rows_across_block_boundaries(spark):
    df = spark.createDataFrame(zip([None, 1, 4096, 4097, 9000]), "times long")
    counts = dict(replicate_rows(df, "times").groupBy("times").count().collect())
    assert counts == {None: 1, 1: 1, 4096: 4096, 4097: 4097, 9000: 9000}


def test_find_overlapping_periods(spark, open_periods):
    def overlaps(left: tuple, right: tuple) -> bool:
        start = max(left[2], right[2])
        return (
            left != right
            and holds(left, right[1], start)
            and holds(right, left[1], start)
        )

    expected = [
        p for p in open_periods if any(overlaps(p, other) for other in open_periods)
    ]
    assert 0 < len(expected) < len(open_periods)
    overlaps_df = find_overlapping_periods(
        spark.createDataFrame(open_periods, PERIODS_SCHEMA), "key"
    )
    assert_same_rows(overlaps_df.collect(), expected)


def test_row_numbers_are_consecutive_for_sparse_and_extreme_keys(spark, rng):
    keys = [*range(-50, 300, 3), *range(2**62, 2**62 + 200), -(2**63), 2**63 - 1]
    rng.shuffle(keys)
    numbered_df = with_row_numbers(
        spark.createDataFrame(zip(keys), "key long"), "key", "number"
    )
    assert_same_rows(numbered_df.collect(), zip(sorted(keys), range(1, len(keys) + 1)))


def test_slices_are_balanced_for_skewed_values(spark):
    df = spark.range(20_000).union(spark.range(2**60, 2**60 + 1))
    sizes_df = Slices.of(df, "id").label(df).groupBy("_slice").count()
    assert sizes_df.agg(F.max("count")).first()[0] < 20_000 / 30


def test_running_sum(spark, dated):
    dated = [(row_id, key or None, dt, amount) for row_id, key, dt, amount in dated]
    totals, expected = {}, []
    for row_id, key, dt, amount in sorted(dated, key=lambda row: (row[2], row[0])):
        totals[key] = sum_or_none([totals.get(key), amount])
        expected.append((row_id, key, dt, amount, totals[key]))
    df = spark.createDataFrame(dated, DATED_SCHEMA)
    summed_df = with_running_sum(
        df, ["key"], "day", Slices.of(df, "id"), "amount", "total"
    )
    assert_same_rows(summed_df.collect(), expected)


def test_rank_handles_large_ties_and_decimals_equal_as_doubles(spark, rng):
    def random_value() -> Decimal | None:
        large_value = 10**20 + Decimal(rng.randrange(3)) / 10_000
        return rng.choice(
            [None, Decimal(7), large_value, Decimal(rng.randrange(-300, 300))]
        )

    rows = [(n, rng.choice(["a", "a", "b", None]), random_value()) for n in range(600)]

    def compute_rank(group, value) -> int:
        group_values = (
            other for _, team, other in rows if team == group and other is not None
        )
        return 1 + sum(value is None or other > value for other in group_values)

    df = spark.createDataFrame(rows, "id long, team string, value decimal(38,4)")
    ranked_df = with_rank(df, ["team"], "value", "rank")
    assert_same_rows(
        ranked_df.collect(), [(*row, compute_rank(*row[1:])) for row in rows]
    )


def test_zero_and_negative_zero_have_equal_rank(spark):
    values = [1.0, *[0.0] * 999, -0.0, -1.0]
    df = spark.createDataFrame(enumerate(values), "id long, value double")
    ranked_df = with_rank(df.withColumn("team", lit("a")), ["team"], "value", "rank")
    assert [row.rank for row in ranked_df.sort("id").collect()] == [
        1,
        *[2] * 1000,
        1002,
    ]


@pytest.mark.parametrize(
    "parents",
    [
        {n: n - 1 or None for n in range(1, 150)},
        {n: n % 37 + 1 for n in range(1, 38)} | {n: n - 1 for n in range(38, 45)},
        {1: 1, 2: 1, 3: 99, 4: 3, 5: None, 6: 7, 7: 6, 0: 7},
        {n: random.Random(n).choice([None, *range(90)]) for n in range(80)},
    ],
    ids=[
        "deep chain",
        "long loop with a tail",
        "own parent and missing parent",
        "random",
    ],
)
def test_roll_up(spark, parents):
    def get_ancestor_path(node: int) -> list[int]:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        return path

    paths = {node: get_ancestor_path(node) for node in parents}
    expected = []
    for node, path in paths.items():
        root_and_depth = (
            (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
        )
        expected.append(
            (
                node,
                *root_and_depth,
                sum(100 + other for other in paths if node in paths[other]),
            )
        )
    nodes_df = spark.createDataFrame(parents.items(), "node long, parent long")
    rollup_df = roll_up(nodes_df.withColumn("amount", col("node") + 100), ["amount"])
    assert_same_rows(rollup_df.collect(), expected)


@pytest.mark.parametrize(
    "item_hash", [xxhash64, lambda *_: lit(0)], ids=["good hash", "every hash collides"]
)
def test_find_duplicates(spark, item_hash):
    baskets = {
        1: "aab",
        2: "abb",
        3: "aba",
        4: "bab",
        5: "aa-",
        6: "-aa",
        7: "aab",
        8: "",
        9: "",
    }
    headers = [(key, "other shop" if key == 7 else "shop") for key in baskets]
    items = [
        (key, item.strip("-") or None)
        for key, basket in baskets.items()
        for item in basket
    ]
    duplicates_df = find_duplicates(
        spark.createDataFrame(headers, "id long, shop string"),
        spark.createDataFrame(items, "id long, item string"),
        "id",
        item_hash,
    )
    assert_same_rows(
        duplicates_df.collect(), [(3, "shop", 1), (4, "shop", 2), (6, "shop", 5)]
    )


def test_round_robin_uses_only_requested_fraction_of_members(spark):
    members_df = spark.createDataFrame(zip([40, 10, 30, 20]), "member long")
    assigned_df = assign_round_robin(
        spark.range(-1, 4), col("id"), members_df, "member", share=0.75
    )
    assert dict(assigned_df.collect()) == {-1: 30, 0: 10, 1: 20, 2: 30, 3: 10}


def test_key_range_of_empty_dataframe_matches_nothing(spark):
    df = spark.range(10)
    assert df.filter(in_key_range(df.filter("id in (3, 6)"), "id")).count() == 4
    assert df.filter(in_key_range(df.limit(0), "id")).count() == 0


def test_connected_components_with_chain_hub_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 400))]
    edges += [(50, 51), (51, 50), (60, 60)]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    hub_roots = dict.fromkeys([*range(101, 400), 999], 100)
    assert roots == dict.fromkeys(range(-19, 20), -20) | hub_roots | {51: 50}
