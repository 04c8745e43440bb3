"""End-to-end tests of the corpus queries and pipeline on sample data, injected bad records and empty tables."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetwake.llm import definitions, queries
from fleetwake.llm.frames import read_corpus_table
from fleetwake.workspace import checkpoint_to_parquet
from tests.comparing import assert_same_rows, assert_same_table, records, collect_rows
from tests.llm.corpora import (
    index_by_id,
    documents,
    run_duckdb_query,
    generate_text,
    table,
    words,
)


@pytest.fixture(scope="module")
def sample(samples):
    return samples / "sf0.001"


@pytest.fixture(scope="module")
def empty(sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "conversations", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(sample / f"{name}.parquet")[:0], data_dir / f"{name}.parquet"
        )
    return data_dir


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.language_model_scores, definitions.UNIGRAM_SCORES_SQL),
        (queries.near_duplicate_classes, definitions.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.quality_verdicts, definitions.QUALITY_BASE_SQL),
        (queries.benchmark_contamination, definitions.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    ids = pq.read_table(sample / "documents.parquet")["doc_id"].to_pylist()
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids],
        }
    )
    expected = run_duckdb_query(sample, sql, folds=folds)
    assert_same_table(query(spark, str(sample)).select(expected.schema.names), expected)


def test_rows_with_duplicate_or_null_ids_are_scored_separately(spark, tmp_path):
    texts = ["one", "one", "two words", "and three more", "", None]
    ids = [*range(len(texts)), *[99] * len(texts), *[None] * len(texts)]
    pq.write_table(table(texts * 3, ids=ids), tmp_path / "documents.parquet")
    actual = collect_rows(
        queries.language_model_scores(spark, str(tmp_path)).drop("held_out")
    )
    scores_by_id = {doc_id: scores for doc_id, *scores in actual}
    assert_same_rows(
        actual,
        [(doc_id, *scores_by_id[i % len(texts)]) for i, doc_id in enumerate(ids)],
    )


def test_identifies_language_of_held_out_documents(spark, sample):
    ground_truth = index_by_id(pq.read_table(sample / "documents.parquet"))
    held_out = [
        row
        for row in records(queries.document_languages(spark, str(sample)))
        if row.held_out
    ]
    assert sum(
        row.lang_pred == ground_truth[row.doc_id].lang and not row.rejected
        for row in held_out
    ) >= 0.97 * len(held_out)


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        lambda spark, data_dir: queries.chat_digests(
            read_corpus_table(spark, data_dir, "conversations")
        ),
        queries.language_model_scores,
        queries.personal_data_spans,
        queries.quality_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty, query):
    assert query(spark, str(empty)).collect() == []


def test_each_stage_removes_only_its_injected_records(spark, tmp_path):
    rng = random.Random(14)
    clean_texts = [" ".join(words(rng, 200)) for _ in range(60)]
    question = " ".join(words(rng, 30))
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )
    injected_by_stage = {
        "language_id": [None, "", "123", generate_text(rng, 200, "east")],
        "line_dedup": [clean_texts[0], f"{clean_texts[1]}!"],
        "jaccard_join": [f"{clean_texts[2]} {generate_text(rng, 9)}"],
        "decontamination": [f"{generate_text(rng, 50)} {question}"],
    }
    texts = clean_texts + [
        text for cases in injected_by_stage.values() for text in cases
    ]
    docs_df = input_df = documents(
        spark, texts, ["north"] * 50 + [None] * (len(texts) - 50)
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, str(tmp_path)))
        del texts[len(clean_texts) : len(clean_texts) + len(injected_by_stage[name])]
        assert docs_df.dtypes == input_df.dtypes
        assert [row.text for _, row in sorted(index_by_id(docs_df).items())] == texts
    assert index_by_id(pack(spark, docs_df, str(tmp_path))).keys() == set(
        range(len(clean_texts))
    )
