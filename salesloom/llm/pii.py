"""Detect PII with rules, then bootstrap from the matches to identifiers that no rule covers.

Rule matches are the seeds. The words around each mention give lexical patterns, such as
``tel:<number>``, and patterns and values form a corpus-wide bipartite graph. Each iteration scores
both sides, as in Snowball (Agichtein and Gravano, 2000):

* a pattern's confidence grows with the fraction of its values that are known and of the same kind;
* a value matched by confident patterns becomes known, and votes in the next iteration.

To limit semantic drift, a pattern is used only if its word is a cue: one that occurs next to
identifiers far more often than the average word. Once a value is detected, all its occurrences are
marked. The graph stores only hashes, never the raw values.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exp,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    log1p,
    md5,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from salesloom.llm.frames import pack_rows
from salesloom.llm.identifiers import (
    SECRET,
    find_candidate_spans,
    is_likely_secret,
    may_contain_identifiers,
    find_rule_spans,
    classify_shape,
)
from salesloom.llm.words import (
    PUNCTUATION,
    Words,
    iter_text_chunks,
    lowercase_texts,
    text_udf,
)
from salesloom.operators.joins import join_summary
from salesloom.sources.scratch import materialized

# Minimum fraction of a cue's occurrences that are next to an identifier, and minimum lift over the
# average word.
MIN_CUE_SHARE, MIN_CUE_LIFT = 0.01, 3.0
# Weight of an unknown value as evidence against a pattern. A value of another kind has weight 1.
UNKNOWN_WEIGHT = 0.25

_CONTEXT_WINDOW_CHARS = 48
_COUNTING_BYTES = 4 << 20
_DUPLICATE_BITMAP_BITS = 1 << 27
_WORD = re.compile(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)")
_MENTIONS_SCHEMA = """mentions array<struct<
    start: bigint, end: bigint, value: bigint, kind: string, origin: string,
    contexts: array<struct<pattern: string, cue: binary>>>>"""


@dataclass(frozen=True)
class PiiFindings:
    """The result of ``find_personal_data``.

    ``documents`` has ``doc_id``, ``text_hash`` and ``spans`` for each row. A span has ``start`` and
    ``end`` in code points, ``kind``, ``confidence``, and its ``origin``: ``rule``, ``seed`` or
    ``context``. ``patterns`` has the accepted ``pattern``, its ``kind`` and its ``confidence``.
    """

    documents: DataFrame
    patterns: DataFrame

    def redact(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace each span in the scanned ``docs`` with ``<KIND>``, merging overlapping spans."""
        pii_docs = self.documents.filter(size("spans") > 0).dropDuplicates(
            ["text_hash"]
        )
        rows = pack_rows(docs, text_hash=_text_hash(text_column))
        rows = join_summary(
            rows, pii_docs.select("text_hash", "spans"), "text_hash", "left"
        )
        masked = text_udf(_mask_spans, "text string")("text", col("spans"))["text"]
        rows = rows.withColumn("text", col("row")[text_column]).withColumn(
            "masked", masked
        )
        row = col("row").withField(f"`{text_column}`", coalesce("masked", "text"))
        return rows.select(row.alias("row")).select("row.*")


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    *,
    min_confidence: float = 0.75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> PiiFindings:
    """Scan every text for e-mail and IP addresses, card and phone numbers, and secrets.

    Bootstrapping starts from the rule matches of ``identifiers``, likely secrets, and the rows of
    ``seeds``, which has ``kind`` and ``value`` columns and may add custom kinds. Rule matches are
    always retained. Iteration stops when no new values are found.

    Null and empty texts have no spans, and long texts are not truncated. Each input row gets a
    result, even if its id is null or duplicated. Texts and values are counted once, so duplicates
    do not affect pattern confidence. Ties between kinds go to the last in alphabetical order. Empty
    input returns no rows, and other columns are not read.
    """
    scan_udf = text_udf(_scan_texts, _MENTIONS_SCHEMA)
    scanned = materialized(
        docs.select(
            col(id_column).alias("doc_id"),
            _text_hash(text_column).alias("text_hash"),
            scan_udf(text_column)["mentions"].alias("mentions"),
        )
    )
    mentions = materialized(scanned.select("text_hash", inline("mentions")).distinct())
    known = mentions.select("value", "kind")
    if seeds is not None:
        user_seeds = seeds.dropna(subset="value").select(
            col("value").cast("string"), "kind"
        )
        known = known.union(user_seeds.select(xxhash64("value"), "kind"))
    known = known.dropna().groupBy("value").agg(F.max("kind").alias("kind"))
    known = materialized(
        known.withColumns({"confidence": lit(1.0), "origin": lit("seed")})
    )

    word_counts = _compute_word_frequencies(
        _deduplicate_texts(docs, text_column, scanned)
    )
    graph = materialized(_build_pattern_value_graph(mentions, word_counts))
    patterns = _select_confident_patterns(graph, known, min_confidence)
    # The loop terminates because the graph is finite and each pass but the last adds known values.
    while True:
        new_values = materialized(
            _score_unknown_values(graph.join(known, "value", "left_anti"), patterns)
        )
        if new_values.isEmpty():
            break
        known = known.unionByName(new_values)
        patterns = _select_confident_patterns(graph, known, min_confidence)
    return PiiFindings(_with_spans(scanned, mentions, known), patterns)


def _text_hash(text_column: str) -> Column:
    return unhex(md5(coalesce(col(text_column).cast("string"), lit(""))))


def _deduplicate_texts(
    docs: DataFrame, text_column: str, scanned: DataFrame
) -> DataFrame:
    """Return the distinct ``text`` values, shuffling only possible duplicates.

    Each duplicated text sets a bit in a fixed-size bitmap. A hash collision causes a unique text
    to be shuffled unnecessarily, but does not change the result.
    """

    def bit_index(text_hash: Column) -> Column:
        return pmod(F.hash(text_hash), lit(_DUPLICATE_BITMAP_BITS)).alias("place")

    duplicates = scanned.groupBy("text_hash").count().filter("count > 1")
    blocks = (
        duplicates.select(bit_index(col("text_hash")))
        .groupBy(expr("place div 64").alias("block"))
        .agg(expr("bit_or(shiftleft(1L, place % 64))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_DUPLICATE_BITMAP_BITS // 64, np.int64)
    bitmap[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("boolean")
    def is_bit_set(indices: pa.Array) -> pa.Array:
        block, bit = np.divmod(indices.to_numpy(), 64)
        return pa.array(((broadcast_bitmap.value[block] >> bit) & 1) == 1)

    texts = docs.select(col(text_column).cast("string").alias("text"))
    maybe_duplicate = is_bit_set(bit_index(_text_hash("text")))
    return texts.filter(~maybe_duplicate).union(
        texts.filter(maybe_duplicate).distinct()
    )


def _compute_word_frequencies(texts: DataFrame) -> DataFrame:
    """Return each lowercased ``word`` with its exact occurrence count in ``uses``."""
    chunk_counts = texts.mapInArrow(_count_words, "word binary, uses bigint")
    return materialized(chunk_counts.groupBy("word").agg(F.sum("uses").alias("uses")))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], _COUNTING_BYTES):
            words, counts = (
                Words(lowercase_texts(texts), PUNCTUATION)
                .spellings.value_counts()
                .flatten()
            )
            yield pa.record_batch({"word": words.cast(pa.binary()), "uses": counts})


def _build_pattern_value_graph(
    mentions: DataFrame, word_counts: DataFrame
) -> DataFrame:
    """Return the distinct (``pattern``, ``value``) edges for patterns whose word is a cue."""
    total_words = word_counts.agg(F.sum("uses")).first()[0]
    baseline_share = mentions.count() / (total_words or 1)
    min_share = max(MIN_CUE_SHARE, MIN_CUE_LIFT * baseline_share)
    contexts = mentions.select("value", inline("contexts"))
    cues = (
        contexts.groupBy("pattern", col("cue").alias("word"))
        .count()
        .join(word_counts, "word")
        .groupBy("pattern")
        .agg((F.sum("count") / F.sum("uses")).alias("share"))
        .filter(col("share") >= min_share)
    )
    return join_summary(contexts, cues, "pattern").select("pattern", "value").distinct()


def _select_confident_patterns(
    graph: DataFrame, known: DataFrame, min_confidence: float
) -> DataFrame:
    """Filter patterns by confidence: support for the top kind / (weighted value count + 1)."""
    votes = (
        graph.join(known, "value", "left")
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("support"), count("*").alias("values"))
    )
    weight = col("values") * when(isnull("kind"), UNKNOWN_WEIGHT).otherwise(1.0)
    return materialized(
        votes.groupBy("pattern")
        .agg(
            F.max(struct("support", "kind"))["kind"].alias("kind"),
            (F.max("support") / (F.sum(weight) + 1)).alias("confidence"),
        )
        .filter(col("confidence") >= min_confidence)
    )


def _score_unknown_values(unknown_edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Score each unknown value by noisy-OR: the probability that any of its patterns is correct."""
    noisy_or = 1 - exp(F.sum(log1p(-col("confidence"))))
    return (
        unknown_edges.join(patterns, "pattern")
        .groupBy("value", "kind")
        .agg(F.round(noisy_or, 6).alias("confidence"))
        .groupBy("value")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select("value", "best.*", lit("context").alias("origin"))
    )


def _with_spans(scanned: DataFrame, mentions: DataFrame, known: DataFrame) -> DataFrame:
    def to_span(mention: Column, confidence: Column) -> Column:
        fields = (
            mention[name].alias(name) for name in ("start", "end", "kind", "origin")
        )
        return struct(*fields, confidence.alias("confidence"))

    learned_spans = (
        mentions.filter(isnull("kind"))
        .drop("kind", "origin")
        .join(known, "value")
        .groupBy("text_hash")
        .agg(collect_set(to_span(struct("*"), col("confidence"))).alias("learnt"))
    )
    direct_matches = F.filter("mentions", lambda mention: isnotnull(mention["kind"]))
    direct_matches = transform(
        direct_matches, lambda mention: to_span(mention, lit(1.0))
    )
    spans = concat(direct_matches, coalesce("learnt", array()))
    return join_summary(scanned, learned_spans, "text_hash", "left").select(
        "doc_id", "text_hash", sort_array(spans).alias("spans")
    )


def _scan_texts(texts: list[bytes]) -> dict:
    mentions = [
        (
            _extract_mentions(text.decode(errors="replace"))
            if may_contain_identifiers(text)
            else []
        )
        for text in texts
    ]
    contexts = [
        context
        for row in mentions
        for mention in row
        for context in mention["contexts"]
    ]
    cues = lowercase_texts([context["cue"].encode() for context in contexts])
    for context, cue in zip(contexts, cues, strict=True):
        context["cue"] = cue
    return {"mentions": mentions}


def _extract_mentions(text: str) -> list[dict]:
    def build_mention(start: int, end: int, kind: str | None, origin: str) -> dict:
        # Hash seed 42 matches Spark's xxhash64, which is used to look up user-supplied seeds.
        value = np.uint64(xxhash.xxh64_intdigest(text[start:end], 42)).view(np.int64)
        contexts = _extract_context_patterns(text, start, end)
        return dict(
            start=start,
            end=end,
            value=value,
            kind=kind,
            origin=origin,
            contexts=contexts,
        )

    rule_spans = find_rule_spans(text)
    return [
        build_mention(start, end, kind, "rule") for kind, start, end in rule_spans
    ] + [
        build_mention(
            start, end, SECRET if is_likely_secret(text[start:end]) else None, "seed"
        )
        for start, end in find_candidate_spans(text, rule_spans)
    ]


def _extract_context_patterns(text: str, start: int, end: int) -> list[dict]:
    """Build patterns from the two words before a mention and the word after it, within its line."""
    placeholder = f"<{classify_shape(text[start:end])}>"
    # Both lists alternate between separators and words, and start and end with a separator.
    before = _WORD.split(
        text[max(0, start - _CONTEXT_WINDOW_CHARS) : start].rpartition("\n")[2]
    )
    after = _WORD.split(text[end : end + _CONTEXT_WINDOW_CHARS].partition("\n")[0])
    patterns = {}
    if len(before) >= 3:
        patterns[f"{before[-2]}{_normalize_gap(before[-1])}{placeholder}"] = before[-2]
    if len(before) >= 5:
        patterns[f"{before[-4]} * {placeholder}"] = before[-4]
    if len(after) >= 3:
        patterns[f"{placeholder}{_normalize_gap(after[0])}{after[1]}"] = after[1]
    return [
        {"pattern": key.lower(), "cue": cue}
        for key, cue in patterns.items()
        if cue.isalpha()
    ]


def _normalize_gap(gap: str) -> str:
    return "".join(gap.split()) or " "


def _mask_spans(texts: list[bytes], spans: pa.Array) -> dict:
    def mask_text(text: str, doc_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in doc_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    pairs = zip((text.decode(errors="replace") for text in texts), spans.to_pylist())
    return {
        "text": [
            mask_text(text, doc_spans) if doc_spans else None
            for text, doc_spans in pairs
        ]
    }
