"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from salesloom import TableStore
from tests.llm import corpus

DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    clean_docs = [(doc_id, corpus.generate_prose(rng, lines=6)) for doc_id in range(60)]
    benchmark_text = corpus.generate_prose(rng, lines=1)
    bad_docs = [
        (100, " | ".join(corpus.words(rng, 80))),
        (101, clean_docs[0][1]),
        (102, clean_docs[1][1].replace(" ", "  ").replace("a", "A")),
        (103, f"{corpus.generate_prose(rng)} {benchmark_text}"),
    ]
    rows = [
        (*row, "ab"[row[0] % 2] if row[0] else None) for row in clean_docs + bad_docs
    ]
    rows += [(*row, "a") for row in corpus.edge_case_documents()]
    tables = {
        "documents": corpus.with_clashing_columns(
            corpus.create_df(spark, rows, DOCS_SCHEMA)
        ),
        "benchmark": corpus.create_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
        "labels": corpus.create_df(
            spark, [(5, 1), (6, None)], "doc_id long, quality int"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def published(spark, folder, tmp_path_factory) -> TableStore:
    store = TableStore(spark, tmp_path_factory.mktemp("stages"))
    corpus_pipeline.run(spark, folder, target=store.root)
    return store


def test_each_stage_removes_only_expected_documents(spark, folder, published):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    results += [published.read(name) for name, _ in corpus_pipeline.STAGES]
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    corpus.assert_columns_preserved(results[-1])
    raw, filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in result.select("doc_id").collect())
        for result in results
    )
    assert raw - filtered == Counter([100, *range(9000, 9006)])
    assert filtered - deduplicated == Counter([101, 102, 9008, 9008])
    assert deduplicated - decontaminated == Counter([103])
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 3
    assert sharded == mixed
    assert set(corpus_pipeline.run(spark, folder).collect()) == set(
        results[-1].collect()
    )


def test_cli_resumes_from_stage_and_writes_same_shards(spark, published, tmp_path):
    expected = published.read("sharding")
    shards_path = str(tmp_path / "shards")
    # The input directory has no corpus, so rows can only come from the published stage output.
    corpus_pipeline.main(
        [str(tmp_path), shards_path, "--target", published.root, "--start-at=sharding"]
    )
    actual = spark.read.parquet(shards_path).select(
        *(f"`{name}`" for name in expected.columns)
    )
    assert Counter(actual.collect()) == Counter(expected.collect())
    rerun_stages = [
        name for name, _ in corpus_pipeline.STAGES if published.superseded(name)
    ]
    assert rerun_stages == ["sharding"]


def test_resume_requires_previous_stage_output(spark, folder, tmp_path):
    with pytest.raises(ValueError):
        corpus_pipeline.run(spark, folder, start_at="sharding")
    with pytest.raises(ValueError):
        corpus_pipeline.run(
            spark, folder, target=str(tmp_path), start_at="no such stage"
        )
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, folder, target=str(tmp_path), start_at="sharding")


def test_every_stage_handles_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, corpus.create_df(spark, [], DOCS_SCHEMA), folder).count() == 0
        )
