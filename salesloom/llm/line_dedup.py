"""Remove lines that are near-duplicates of an earlier line in the corpus.

1. Count word frequencies across the corpus and sort each line's word set, rarest first.
2. Deduplicate identical sets, so repeated lines are processed only once.
3. Self-join the sets on their prefix words and apply the ``set_join`` filters. Only a few numbers
   per set are shuffled, and the output is candidate groups rather than pairs.
4. Fetch the text of the candidates and verify their Jaccard similarity.
5. Drop lines that have an earlier match, and label each matched line with its connected component.

Bucket sizes are not capped: skewed buckets are tiled across multiple tasks. Through step 3, words
are represented by 48-bit hashes.
"""

import math
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from salesloom.llm.arrays import lengths_to_offsets
from salesloom.llm.frames import (
    row_limited_batches,
    document_key,
    pack_rows,
    plain_encoding,
    eager_shuffle_cleanup,
)
from salesloom.llm.set_join import (
    PREFIX_WORD_BYTES,
    SIGNATURE_TYPE,
    candidate_groups,
    frequency_classes,
    compute_signatures,
    verified_matches,
)
from salesloom.llm.tiles import map_tiles, assign_tiles
from salesloom.llm.word_counts import count_words
from salesloom.llm.words import text_udf
from salesloom.operators.components import connected_components
from salesloom.operators.joins import join_summary
from salesloom.sources.scratch import materialized

_SET_KEY = ["digest", "size", "low", "high"]


def find_line_matches(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    block_size: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each original ``row`` with its deduplicated ``text`` and its line ``matches``.

    Two lines match if their word sets have a Jaccard similarity of at least ``threshold``.
    Tokenization removes ASCII punctuation and lowercases A to Z. Lines are ordered by document id
    and line number. Each task compares at most about ``2 * block_size`` sets from a bucket.

    ``matches`` has one entry per matched line, with these fields:

    - ``line_no``: the zero-based line number.
    - ``n_links``: the number of lines it matches.
    - ``first_doc_id``, ``first_line_no``: the earliest among the line and its matches.
    - ``removed``: whether the line has an earlier match and is therefore dropped.
    - ``class_doc_id``, ``class_line_no``: the earliest line in its connected component.

    Null texts stay null, lines without words are kept, and a text with all lines removed becomes
    empty. Long texts and lines are not truncated. Null ids sort first, and texts that share an id
    are ordered by hash. Rows with the same id and text are treated as one document and get the same
    result. Empty input returns no rows. All other columns are preserved in ``row``.
    """
    exact_threshold = Fraction(threshold).limit_denominator(1000)
    if not 0 < exact_threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    packed_docs = pack_rows(docs, document=document_key(id_column, text_column))
    text = col("row")[text_column].cast("string")
    texts = packed_docs.select("document", text.alias("text"))
    with eager_shuffle_cleanup(docs.sparkSession), plain_encoding(docs.sparkSession):
        lines = materialized(_compute_line_signatures(texts, exact_threshold))
        sets = materialized(_deduplicate_sets(lines))
        with row_limited_batches(docs.sparkSession):
            candidates = materialized(
                _find_candidates(sets, exact_threshold, block_size)
            )
        verified = _verify_candidates(
            candidates, sets, texts, exact_threshold, block_size
        )
        components = _with_classes(materialized(verified))
        matches = materialized(_group_matches_by_document(lines, sets, components))

    removed_indices = F.filter("matches", lambda match: match["removed"])["line_no"]
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), removed_indices
    )
    deduped_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return (
        packed_docs.join(matches, "document", "left")
        .withColumn("matches", coalesce("matches", array()))
        .withColumn(
            "lines", when(array_contains("matches.removed", True), split(text, "\n"))
        )
        .select(
            "row",
            when(isnull("lines"), text).otherwise(deduped_text).alias("text"),
            "matches",
        )
    )


def drop_near_duplicate_lines(
    docs: DataFrame, *, text_column: str = "text", **options
) -> DataFrame:
    """Remove near-duplicate lines from the text column, preserving every row of ``docs``.

    ``options`` are passed to ``find_line_matches``.
    """
    result = find_line_matches(docs, text_column=text_column, **options)
    row = col("row").withField(f"`{text_column}`", col("text"))
    return result.select(row.alias("row")).select("row.*")


def _compute_line_signatures(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the location (``place``) and signature of each line with at least one word."""
    word_counts = count_words(texts, "text")
    freq_classes_bc = texts.sparkSession.sparkContext.broadcast(
        frequency_classes(word_counts)
    )

    def compute_chunk_signatures(chunk: list[bytes]) -> dict:
        signatures = compute_signatures(
            b"\n".join(chunk).split(b"\n"), freq_classes_bc.value, threshold
        )
        offsets = lengths_to_offsets([text.count(b"\n") + 1 for text in chunk])
        return {"lines": pa.ListArray.from_arrays(offsets, signatures)}

    line_signatures = text_udf(
        compute_chunk_signatures, f"lines array<{SIGNATURE_TYPE}>"
    )("text")["lines"]
    return (
        texts.select("document", line_signatures.alias("lines"))
        .select("document", posexplode("lines").alias("line_no", "signature"))
        .select(struct("document", "line_no").alias("place"), "signature.*")
        .filter("size > 0")
    )


def _deduplicate_sets(lines: DataFrame) -> DataFrame:
    """Return each distinct word set with its ``first`` location and its number of ``copies``.

    The generated ``set_id`` is only stable once the result is materialized.
    """
    return (
        lines.groupBy(*_SET_KEY)
        .agg(
            F.min("place").alias("first"),
            count("*").alias("copies"),
            *(any_value(name).alias(name) for name in ("wide", "prefix")),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )


def _find_candidates(
    sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return ``set_id`` and sorted ``groups`` for sets with a candidate match after filtering."""
    prefix_starts = sequence(lit(1), length("prefix"), lit(PREFIX_WORD_BYTES))
    word_hash = F.hash(substring("prefix", "start", PREFIX_WORD_BYTES))
    postings = sets.select(
        "*", posexplode(prefix_starts).alias("position", "start")
    ).select(
        "set_id", "size", "low", "high", "wide", "position", word_hash.alias("word")
    )
    members = map_tiles(
        assign_tiles(postings, "word", "set_id", block_size).drop("side"),
        "word",
        partial(candidate_groups, threshold=threshold),
        "set_id bigint, group bigint",
    )
    # The collected array is bounded: a set has no more groups than prefix words.
    return members.groupBy("set_id").agg(
        sort_array(collect_set("group")).alias("groups")
    )


def _verify_candidates(
    candidates: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    block_size: int,
) -> DataFrame:
    """Run ``verified_matches`` on each tile and aggregate by ``set_id`` and ``linked`` set."""
    set_metadata = struct("set_id", "first", "copies", "groups", "size", "low", "high")
    candidates_by_doc = materialized(
        sets.join(candidates, "set_id")
        .groupBy("first.document")
        .agg(collect_list(set_metadata).alias("sets"))
    )
    sets_with_text = transform(
        "sets",
        lambda entry: entry.withField("line", col("lines")[entry["first"]["line_no"]]),
    )
    members = materialized(
        texts.join(candidates_by_doc, "document")
        .select("sets", split("text", "\n").alias("lines"))
        .select(inline(sets_with_text))
        .dropDuplicates(["set_id"])
        .select("*", posexplode("groups").alias("number", "group"))
        .withColumn("earlier_groups", F.slice("groups", 1, col("number")))
        .drop("groups", "number")
    )
    output_columns = (
        "set_id",
        "set_id as linked",
        "copies as similar",
        "first as earliest",
    )
    matches = map_tiles(
        # Use smaller tiles because verifying a pair is much more expensive than filtering it.
        assign_tiles(members, "group", "set_id", math.ceil(block_size / 4)),
        "group",
        partial(verified_matches, threshold=threshold),
        members.selectExpr(*output_columns).schema,
        order=["first"],
    )
    return _aggregate_matches(matches, "set_id", "linked")


def _aggregate_matches(matches: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = F.sum("similar").alias("similar"), F.min("earliest").alias("earliest")
    return matches.groupBy(*keys).agg(*agg_exprs)


def _with_classes(verified: DataFrame) -> DataFrame:
    """Aggregate matches by ``set_id`` and label each set with its connected component.

    Returns the number of ``similar`` lines, the ``earliest`` one, and the earliest line in the
    component as ``class``.
    """
    roots = connected_components(verified.select("set_id", "linked")).toDF(
        "set_id", "root"
    )
    set_matches = _aggregate_matches(verified, "set_id").join(roots, "set_id", "left")
    set_matches = materialized(
        set_matches.withColumn("root", coalesce("root", "set_id"))
    )
    component_labels = set_matches.groupBy("root").agg(F.min("earliest").alias("class"))
    return join_summary(set_matches, component_labels, "root")


def _group_matches_by_document(
    lines: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    matched_sets = materialized(
        sets.join(components, "set_id", "left")
        .select(
            *_SET_KEY,
            (col("copies") - 1 + zeroifnull("similar")).alias("n_links"),
            *(coalesce(name, "first").alias(name) for name in ("earliest", "class")),
        )
        .filter("n_links > 0")
    )
    match = struct(
        "place.line_no",
        "n_links",
        col("earliest.document.id").alias("first_doc_id"),
        col("earliest.line_no").alias("first_line_no"),
        (col("earliest") != col("place")).alias("removed"),
        col("class.document.id").alias("class_doc_id"),
        col("class.line_no").alias("class_line_no"),
    )
    return (
        lines.join(matched_sets, _SET_KEY)
        .groupBy("place.document")
        .agg(sort_array(collect_set(match)).alias("matches"))
    )
