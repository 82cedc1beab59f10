"""Test the holdout split, hashed term frequencies and the text classifier."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stowage.errors import NoTrainingRowsError
from stowage.ml.holdout import HELD_OUT_BUCKETS, assign_buckets, split_holdout
from stowage.ml.text import (
    TERM_BUCKETS,
    area_under_roc,
    fit_classifier,
    score_texts,
    score_vectors,
    vectorize_text,
)
from tests.support import assert_rows_equal, create_df, collect_rows


def test_holds_out_ten_percent_regardless_of_partitioning(spark):
    count = 40_000
    bucketed_df = assign_buckets(spark.range(count), "id")
    rows = collect_rows(bucketed_df)
    assert {bucket for _, bucket, _ in rows} == set(range(101))
    assert all(held_out == (bucket in HELD_OUT_BUCKETS) for _, bucket, held_out in rows)
    assert abs(sum(held_out for *_, held_out in rows) - count / 10) <= 1.5 * math.sqrt(
        count
    )
    assert_rows_equal(assign_buckets(spark.range(count).repartition(3), "id"), rows)
    assert collect_rows(assign_buckets(spark.range(count), "id", seed=1)) != rows


def test_splits_are_disjoint_and_complete_and_only_train_has_labels(spark):
    df = spark.range(500).withColumn("label", lit(1))
    train_df, test_df = split_holdout(assign_buckets(df, "id"))
    assert ("label" in train_df.columns, "label" in test_df.columns) == (True, False)
    assert_rows_equal(
        train_df.select("id").union(test_df.select("id")), [(n,) for n in range(500)]
    )


def test_vectorize_splits_on_ascii_whitespace_and_ignores_case(spark):
    texts = [
        "Vor vor\tVOR\r\n\x0b\x0c  tal ",
        "vor vor vor tal",
        "a\u00a0b",
        " \n",
        None,
    ]
    rows = vectorize_text(
        create_df(spark, "text STRING", *((text,) for text in texts))
    ).collect()
    mixed_case, lowercase, nbsp_joined, blank, null_text = (row.terms for row in rows)
    assert isinstance(mixed_case, SparseVector)
    assert (mixed_case.size, sorted(mixed_case.values)) == (TERM_BUCKETS, [1, 3])
    assert mixed_case == lowercase
    assert [vector.numNonzeros() for vector in (nbsp_joined, blank, null_text)] == [
        1,
        0,
        0,
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (f"{'good' if n % 4 == 0 else 'dull'} story {n}", int(n % 4 == 0))
        for n in range(80)
    ]
    return create_df(spark, "body STRING, label INT", *rows, (None, 0))


def test_saved_model_matches_fitted_model_on_raw_text(spark, folder, labelled):
    vectors_df = vectorize_text(labelled, "body")
    model = fit_classifier(vectors_df, "body")
    model.save(folder)
    assert area_under_roc(score_vectors(model, vectors_df)) == 1

    unseen_df = create_df(
        spark, "body STRING", ("GOOD news",), ("good NEWS",), ("dull news",), (None,)
    )
    scored_rows = collect_rows(score_texts(PipelineModel.load(folder), unseen_df))
    assert scored_rows == collect_rows(score_texts(model, unseen_df))
    assert [prediction for *_, prediction in scored_rows] == [1, 1, 0, 0]
    assert scored_rows[0][1] == scored_rows[1][1]


def test_newly_fitted_model_scores_after_session_uses_observation(spark, labelled):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    model = fit_classifier(vectorize_text(labelled, "body"), "body", max_iterations=1)
    assert len(collect_rows(score_texts(model, labelled))) == 81


def test_single_class_model_predicts_that_class_and_empty_training_set_raises(labelled):
    vectors_df = vectorize_text(labelled, "body")
    text_df = labelled.select("body").limit(1)
    single_class_model = fit_classifier(vectors_df.where("label = 1"), "body")
    assert collect_rows(score_texts(single_class_model, text_df).drop("body")) == [
        (1.0, 1)
    ]
    with pytest.raises(NoTrainingRowsError):
        fit_classifier(vectors_df.limit(0), "body")


def test_area_under_roc_is_exact_for_many_distinct_scores(spark):
    labels = [int(n * n % 7 < n / 1500) for n in range(10_000)]
    rows = ((rank / 10_000, label) for rank, label in enumerate(labels))
    scored_df = create_df(spark, "probability DOUBLE, label INT", *rows)
    n_positives = sum(labels)
    concordant_pairs = (
        sum(rank * label for rank, label in enumerate(labels))
        - n_positives * (n_positives - 1) / 2
    )
    assert area_under_roc(scored_df) == pytest.approx(
        concordant_pairs / n_positives / (10_000 - n_positives), abs=1e-12
    )
