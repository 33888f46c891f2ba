"""Reports that run each corpus operator with its production settings on a folder of tables.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<table>.parquet``. Every
report returns one row per row of its main input table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from salesloom.llm.decontamination import compute_benchmark_overlap
from salesloom.llm.identifiers import RULE_KINDS, SECRET
from salesloom.llm.line_dedup import find_line_matches
from salesloom.llm.mixing import plan_mixture
from salesloom.llm.pii import find_personal_data
from salesloom.llm.quality_classifier import classify_quality, fit_text_classifier
from salesloom.llm.quality_rules import assess_quality, fit_line_model
from salesloom.llm.sharding import assign_shards, record_size
from salesloom.llm.simhash import find_near_duplicate_groups
from salesloom.llm.toxicity import fit_toxicity, score_toxicity
from salesloom.llm.warc import read_archives, write_archives
from salesloom.operators.joins import join_summary
from salesloom.operators.ordering import with_row_numbers
from salesloom.sources.folders import remove_at_exit
from salesloom.sources.scratch import new_scratch_path, materialized

NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.3

# DuckDB SQL equivalent of ``archived_pages``.
ARCHIVED_PAGES_SQL = """
with payloads as (
    select page_id,
           strlen(coalesce(html, '')) as payload_bytes,
           sha1(coalesce(html, '')) as payload_digest,
           max(page_id) over (partition by coalesce(html, '')) as stored_page
    from pages
), revisits as (
    select *, payload_bytes >= 1000 and page_id < stored_page as is_revisit from payloads
)
select page_id, payload_bytes, payload_digest,
       case when is_revisit then 'revisit' else 'response' end as record_type,
       case when is_revisit then stored_page end as refers_to
from revisits
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifiers."""
    return crc32(doc_id.cast("string")) % 4 == 2


def cyclic_source_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources, sorted by name with nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed = materialized(sources.withColumn("place", monotonically_increasing_id()))
    weight = (col("number") - 1) % 3 + 1
    return with_row_numbers(indexed, "place", "number").select(
        "source", weight.alias("weight")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC archives and report each payload's size and digest.

    A revisit record reports the payload and page id of the response it refers to. The archives are
    written to the shared scratch folder.
    """
    archive_path = new_scratch_path(spark)
    write_archives(read_table(spark, folder, "pages"), archive_path)
    remove_at_exit(spark, archive_path)
    payload = struct(
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    records = materialized(
        read_archives(spark, archive_path).withColumn("payload", payload).drop("url")
    )
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id as refers_to_record", "payload", "page_id as refers_to"
    )
    revisits = join_summary(
        records.filter("record_type = 'revisit'").drop("payload"),
        originals.distinct(),
        "refers_to_record",
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload.*", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight size-balanced shards, and report its size and checksum.

    ``slot`` is its position in the shard. ``grown_shard`` is null because a new shard is populated
    by editing the slot map, so the assignment cannot be derived from the id.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        "text",
        record_size("text").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    return assign_shards(docs, shards=NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and digest of each document's PII rule matches, and all spans as a string.

    Spans are formatted as ``kind:start:end``. ``n_discovered`` counts those detected from context.
    """
    kinds = lit([*RULE_KINDS, SECRET])

    def filter_spans(spans: Column, field: str, value: str) -> Column:
        return F.filter(spans, lambda span: span[field] == value)

    def serialize_spans(spans: Column) -> Column:
        def to_sort_entry(span: Column) -> Column:
            text = concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "text"
            )
            return struct(array_position(kinds, span["kind"]), span["start"], text)

        return array_join(sort_array(transform(spans, to_sort_entry))["text"], ",")

    spans = col("spans")
    rule_spans = filter_spans(spans, "origin", "rule")
    spans_by_metric = {
        f"n_{kind}": filter_spans(rule_spans, "kind", kind) for kind in RULE_KINDS
    }
    return find_personal_data(read_table(spark, folder, "documents")).documents.select(
        "doc_id",
        *(
            size(matches).cast("bigint").alias(name)
            for name, matches in spans_by_metric.items()
        ),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
        size(filter_spans(spans, "origin", "context"))
        .cast("bigint")
        .alias("n_discovered"),
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a line model to the corpus and return each document's metrics and ``kept`` flag."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_line_model(docs, read_table(spark, folder, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(docs, model).select(
        "row.doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "content_share",
        "boilerplate_lines",
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and longest match."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lengths = col("matches.length")
    longest = get(
        "matches", (array_position(lengths, array_max(lengths)) - 1).cast("int")
    )
    return compute_benchmark_overlap(
        docs, read_table(spark, folder, "benchmark")
    ).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        zeroifnull(longest["length"]).alias("longest_match"),
        longest["start"].alias("longest_match_start"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with near-duplicates of earlier lines removed, and its line matches."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    n_links = aggregate(
        "matches.n_links", lit(0).cast("bigint"), lambda total, n: total + n
    )
    removed = F.filter("matches", lambda match: match["removed"])
    return find_line_matches(docs).select(
        "row.doc_id",
        "text",
        size(removed).cast("bigint").alias("n_removed"),
        n_links.alias("n_links"),
        "matches",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and passages. Training excludes the holdout."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(
        docs, fit_toxicity(docs, _read_training_labels(spark, folder))
    ).select(
        "row.doc_id",
        is_held_out(col("row.doc_id")).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document in a corpus-sized ``cyclic_source_weights`` mixture."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mixture(docs, cyclic_source_weights(docs)).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "rate",
        "copies",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality. Training excludes the holdout.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read_table(spark, folder, "documents")
    classifier = fit_text_classifier(docs, _read_training_labels(spark, folder))
    scored = classify_quality(docs, classifier, host=col("source"), path=col("lang"))
    return scored.withColumn("held_out", is_held_out(col("doc_id")))


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out(col("doc_id")))
