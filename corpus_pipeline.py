"""Five-stage pipeline that turns raw documents into shards of training text.

Each stage takes the session, the previous stage's output, and the corpus directory, which also
contains ``labels`` and ``benchmark``. All stages except the last preserve the input columns.
Every stage accepts an empty DataFrame and passes extra columns through unchanged.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesloom import build_session
from salesloom.llm.decontamination import decontaminate
from salesloom.llm.mixing import mix_sources
from salesloom.llm.quality_rules import filter_by_quality, fit_line_model
from salesloom.llm.queries import NUM_SHARDS, cyclic_source_weights, read_table
from salesloom.llm.sharding import assign_shards, write_shards
from salesloom.llm.simhash import drop_near_duplicates
from salesloom.sources.scratch import materialized
from salesloom.sources.store import TableStore


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or mostly boilerplate.

    Documents with identical text are either all kept or all dropped.
    """
    return filter_by_quality(
        docs, fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per group. Blank texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Keep null and empty texts."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to cyclic source weights (1, 2, 3, 1, ...), with at most three copies per row.

    A null source is weighted like any other source.
    """
    return mix_sources(docs, cyclic_source_weights(docs), max_copies=3)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``virtual_slot``, ``shard`` and ``position`` to every row, including duplicates."""
    return assign_shards(docs, shards=NUM_SHARDS)


STAGES = [
    ("quality_rules", keep_content),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", drop_benchmark_text),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    target: str | None = None,
    start_at: str | None = None,
) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each output as Parquet.

    If ``target`` is set, each output is published there under its stage name so that dropped rows
    can be traced. Otherwise the outputs are scratch tables. Use ``start_at`` to resume an
    interrupted run at that stage, from the previous stage's last published output.
    """
    stage_names = [name for name, _ in STAGES]
    store = TableStore(spark, target)
    if start_at is not None and (start_at not in stage_names or not target):
        raise ValueError(
            f"start_at needs a target, and must be one of {', '.join(stage_names)}"
        )
    start = stage_names.index(start_at) if start_at else 0
    docs = (
        store.read(stage_names[start - 1])
        if start
        else read_table(spark, sf_dir, "documents")
    )
    for name, stage in STAGES[start:]:
        stage_output = stage(spark, docs, sf_dir)
        docs = (
            store.publish(name, stage_output) if target else materialized(stage_output)
        )
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Clean a corpus and write one directory per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder of documents, labels and benchmark")
    parser.add_argument("shards", help="a new folder for the shards")
    parser.add_argument("--target", help="where to publish the result of each stage")
    parser.add_argument(
        "--start-at", choices=dict(STAGES), help="the stage to go on with"
    )
    args = parser.parse_args(arguments)
    sharded = run(
        build_session(), args.corpus, target=args.target, start_at=args.start_at
    )
    write_shards(sharded, args.shards)


if __name__ == "__main__":
    main()
