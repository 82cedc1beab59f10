"""Test each corpus pipeline stage and the end-to-end run from documents to token IDs."""

import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from stowage.jobs.dataset import source
from stowage.llm.piece_model import PieceModel
from stowage.llm.sentence_pieces import decode
from stowage.llm.storage import stored
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

PASSAGE = generate_text(1, 60)
ARTICLE = generate_text(2, 200)
OWN = generate_text(3, 30)
CLEAN_ROWS = [(1, f"{PASSAGE}\n{generate_text(4, 30)}"), (2, ARTICLE)]
CLEAN_ROWS += [(n, generate_text(n, 40)) for n in range(10, 40)]
DIRTY_ROWS = [
    (3, f"{OWN}\n{PASSAGE}"),
    (4, ARTICLE),
    (5, f"{ARTICLE} and more"),
    (6, ARTICLE.replace(" ", "### ")),
    CLEAN_ROWS[-1],
]


def create_documents_df(spark, rows):
    docs = documents(spark, rows).withColumn("source", when(col("doc_id") > 20, "web"))
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    return stored(add_conflicting_columns(docs, "removed_runs", "shuffle_key"))


def test_stages_produce_expected_rows_and_preserve_schema(spark):
    results = [create_documents_df(spark, [*CLEAN_ROWS, *DIRTY_ROWS, *EDGE_CASE_ROWS])]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], "")))
    input_df, filtered_df, line_dedup_df, near_dedup_df, mixed_df, encoded_df = results
    assert all(
        df.dtypes == input_df.dtypes
        for df in (filtered_df, line_dedup_df, near_dedup_df, mixed_df)
    )
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [*CLEAN_ROWS, *DIRTY_ROWS[:3], DIRTY_ROWS[4]],
    )
    assert_rows_equal(
        line_dedup_df.select("doc_id", "text"),
        [*CLEAN_ROWS, (3, OWN), DIRTY_ROWS[2], DIRTY_ROWS[4]],
    )
    assert_rows_equal(
        near_dedup_df, collect_rows(create_documents_df(spark, [*CLEAN_ROWS, (3, OWN)]))
    )
    assert set(collect_rows(mixed_df)) < set(collect_rows(near_dedup_df))
    decoded_df = decode(encoded_df, PieceModel())
    assert_rows_equal(
        decoded_df.select("doc_id", "text"),
        collect_rows(mixed_df.select("doc_id", "text")),
    )


@pytest.mark.parametrize("name", ["line_dedup", "source_mixing"])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, name):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    assert set(
        collect_rows(dict(corpus_pipeline.STAGES)[name](spark, docs, ""))
    ) <= set(collect_rows(docs))


def test_run_drops_low_quality_docs_and_encodes_losslessly(spark, sample):
    encoded_df = corpus_pipeline.run(spark, str(sample))
    low_quality_df = source(spark, str(sample), "labels").where("quality = 0")
    assert (
        encoded_df.count() > 500 and encoded_df.join(low_quality_df, "doc_id").isEmpty()
    )
    decoded_df = decode(encoded_df, PieceModel())
    assert decoded_df.where("NOT round_trip OR length(text) != n_chars").isEmpty()


def test_run_on_empty_corpus_returns_no_rows(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
