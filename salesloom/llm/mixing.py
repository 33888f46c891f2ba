"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate: its expected number of copies in the output. Among the rates
that meet every source's target word count and respect the copy limit, those closest in relative
entropy to a uniform rate of 1 are ``min(limit, exp(tilt * words))``. The tilts, one per source,
minimise a convex dual whose gradient is the expected word count minus the target. They are found
with Newton's method, using one aggregation per iteration. Because the tilt is multiplied by the
word count, the rates of long documents change the most.

Rates are rounded to copy counts by Pareto order sampling (Rosén, 1997). Each document gets the
integer part of its rate. Documents are then ranked in a random order that favours larger fractional
parts, and each gets one extra copy until the source reaches its target. Every source therefore ends
up within half a document of its target.

Each task processes only a subset of a source's documents, or of the sources. This handles both
heavy skew (one source holding most of the corpus) and high cardinality (one source per web host).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    nullifzero,
    sign,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from salesloom.llm.frames import pack_rows, hash_uniform
from salesloom.llm.words import Words, text_udf
from salesloom.sources.scratch import materialized

# Rounding uses the exact target, so it corrects the residual error from Newton's method.
_RELATIVE_TOLERANCE = 1e-4
_MAX_ITERATIONS = 60


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each row to include in the mixture.

    ``weights`` has ``source`` and ``weight`` columns. A budget of ``total_share`` times the total
    word count is allocated to sources by weight. Each target is capped at ``max_copies`` times the
    source's size, and any excess is redistributed to the other sources. The result contains the
    original ``row``, its word count as ``size``, its source's ``source_size`` and ``target``, its
    ``rate``, and its ``copies``. Results are deterministic for a given ``seed``.

    Null is treated as a regular source. Weights are precise to 18 decimal places and are summed per
    source. Sources without a positive weight are excluded from the mixture. Null and empty texts
    have no words, and get one copy if their source has a positive target. Long texts are never
    split. Rows with the same id (including null), text and source get the same number of copies.
    Empty input returns no rows. All other columns are preserved in ``row``.
    """
    if max_copies < 1 or total_share < 0:
        raise ValueError(
            "max_copies must be at least 1, and total_share cannot be negative"
        )
    count_words = text_udf(lambda texts: {"words": Words(texts).counts}, "words bigint")
    packed_docs = pack_rows(
        docs,
        source=_source_key(source_column),
        size=count_words(text_column)["words"],
        draw=hash_uniform(id_column, text_column, lit(seed)),
    )
    doc_stats = materialized(packed_docs.drop("row"))
    length_stats = materialized(
        doc_stats.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    targets = _compute_source_targets(length_stats, weights, total_share, max_copies)
    sources = _with_cutoffs(
        doc_stats, _with_tilts(length_stats, targets, max_copies), max_copies
    )
    rate = _sampling_rate(max_copies)
    copies = floor(rate).cast("int") + (_sampling_priority(rate) < col("cutoff")).cast(
        "int"
    )
    return packed_docs.join(sources, "source").select(
        "row",
        "size",
        "source_size",
        "target",
        rate.alias("rate"),
        copies.alias("copies"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mixture``, which receives ``options``."""
    plan = plan_mixture(docs, weights, **options)
    return plan.select(inline(array_repeat("row", "copies")))


def _source_key(column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(column).cast("string").alias("name"))


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("target") > 0, capped_rate).otherwise(0.0)


def _sampling_priority(rate: Column) -> Column:
    """Return the Pareto sampling priority for an extra copy, from 0 (first) to 1 (last).

    Integer rates have priority 1 and never get an extra copy.
    """
    fraction = rate - floor(rate)
    draw = col("draw")
    return draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw))


def _compute_source_targets(
    length_stats: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Return each source's ``source_size``, ``target``, and ``shortest`` and ``longest`` lengths.

    Each iteration allocates the remaining budget to uncapped sources by weight, until no more
    sources reach their cap. This is Newton's method on a concave function, so it converges in a few
    iterations for any number of sources.
    """
    # Decimal sums are order-independent, which makes reruns bit-for-bit reproducible.
    source_weights = weights.groupBy(_source_key("source").alias("source")).agg(
        F.sum(col("weight").cast("decimal(38,18)")).alias("weight")
    )
    source_sizes = length_stats.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.min(nullifzero("size")).alias("shortest"),
        F.max(nullifzero("size")).alias("longest"),
    )
    sources = materialized(source_sizes.join(source_weights, "source", "left"))
    weight = greatest("weight", lit(0))
    max_words = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        sum_columns = (
            "source_size",
            when(is_capped, max_words).otherwise(0),
            when(~is_capped, weight),
        )
        total_words, capped_words, uncapped_weight = sources.agg(
            *map(F.sum, sum_columns)
        ).first()
        next_estimate = (
            (total_share * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_estimate <= words_per_weight:
            target = least(max_words.cast("double"), weight * words_per_weight)
            return sources.withColumn("target", target).drop("weight")
        words_per_weight = next_estimate


def _with_tilts(
    length_stats: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual problem for each source's ``tilt``.

    The Hessian is diagonal because each document belongs to exactly one source.
    """
    tilt, low, high, expected_words, target = map(
        col, ("tilt", "low", "high", "taken", "target")
    )
    # Bracket the solution with the tilts implied by the shortest and longest document lengths.
    log_ratio = log(try_divide(target, "source_size"))
    bounds = [zeroifnull(log_ratio / col(length)) for length in ("shortest", "longest")]
    midpoint = sign(low) * sqrt(low * high)
    is_capped = target >= col("source_size") * float(max_copies)
    state = (
        targets.withColumns({"low": least(*bounds), "high": greatest(*bounds)})
        .withColumn(
            "tilt", when(is_capped, math.log(max_copies) + 1).otherwise(midpoint)
        )
        .drop("shortest", "longest")
    )

    rate = _sampling_rate(max_copies)
    words = col("words")
    curvature = F.sum(when(rate < max_copies, rate * words * col("size")))
    newton_tilt = tilt - try_divide(expected_words - target, "curvature")
    for _ in range(_MAX_ITERATIONS):
        agg_exprs = F.sum(rate * words).alias("taken"), curvature.alias("curvature")
        evaluated = materialized(
            length_stats.join(state, "source").groupBy(*state.columns).agg(*agg_exprs)
        )
        exceeds_tolerance = (
            F.abs(expected_words - target) > _RELATIVE_TOLERANCE * target
        )
        if evaluated.filter(exceeds_tolerance).isEmpty():
            break
        next_tilt = when(
            (low < newton_tilt) & (newton_tilt < high), newton_tilt
        ).otherwise(midpoint)
        state = (
            evaluated.withColumn(
                "low", when(expected_words < target, tilt).otherwise(low)
            )
            .withColumn("high", when(expected_words > target, tilt).otherwise(high))
            .withColumn("tilt", when(exceeds_tolerance, next_tilt).otherwise(tilt))
            .select(*state.columns)
        )
    # Cast to single precision to mask floating-point differences caused by summation order.
    return evaluated.select(
        "source", "source_size", "target", tilt.cast("float").alias("tilt")
    )


def _with_cutoffs(
    doc_stats: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's ``cutoff``: documents with a priority below it get an extra copy.

    Priorities are range-bucketed. Cumulative word counts identify the bucket in which the source
    reaches its target, and only that bucket is sorted.
    """
    num_partitions = int(
        doc_stats.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = 1 << max(10, num_partitions.bit_length())
    rate = _sampling_rate(max_copies)
    words = col("words")
    bucketed_docs = doc_stats.join(sources, "source").select(
        "source",
        "target",
        "size",
        (floor(rate) * col("size")).alias("certain"),
        _sampling_priority(rate).alias("priority"),
        floor(_sampling_priority(rate) * num_buckets).alias("slice"),
    )
    source_window = Window.partitionBy("source")
    preceding_words = F.sum(words).over(source_window.orderBy("slice")) - words
    cutoff_buckets = materialized(
        bucketed_docs.groupBy("source", "target", "slice")
        .agg(F.sum("size").alias("words"), F.sum("certain").alias("certain"))
        .withColumn(
            "missing",
            col("target") - F.sum("certain").over(source_window) - preceding_words,
        )
        .filter((col("missing") > 0) & (col("slice") < num_buckets))
        .groupBy("source")
        .agg(F.max("slice").alias("slice"), F.min("missing").alias("missing"))
    )
    exceeds_target = F.sum(words).over(
        source_window.orderBy("priority")
    ) - words / 2 > col("missing")
    cutoff = when(exceeds_target, col("priority")).otherwise(
        (col("slice") + 1) / num_buckets
    )
    cutoffs = (
        bucketed_docs.join(cutoff_buckets, ["source", "slice"])
        .groupBy("source", "slice", "missing", "priority")
        .agg(F.sum("size").alias("words"))
        .withColumn("cutoff", cutoff)
        .groupBy("source")
        .agg(F.min("cutoff").alias("cutoff"))
    )
    return materialized(sources.join(cutoffs, "source", "left").fillna({"cutoff": 0.0}))
