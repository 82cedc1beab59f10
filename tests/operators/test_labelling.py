"""Tests for applying a user-supplied labelling function to a DataFrame."""

from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, size

from stowage.operators.labelling import NO_LABELS, label_rows
from tests.support import (
    assert_rows_equal,
    create_df,
    get_partition_sizes,
    count_shuffles,
)


def test_keeps_high_confidence_labels_in_order_and_falls_back_to_placeholder(spark):
    scores = {
        "a": [("Sky", 0.95), ("Tree", 0.9), ("Bird", 1.0)],
        "b": [("Tree", 0.9)],
        "": [],
    }
    urls_df = create_df(spark, "url STRING", ("a",), ("a",), ("b",), ("",), (None,))
    labelled_df = label_rows(urls_df, "url", lambda url: scores[url])
    unlabelled_rows = [(url, [NO_LABELS]) for url in ("b", "", None)]
    assert_rows_equal(labelled_df, [("a", ["Sky", "Bird"])] * 2 + unlabelled_rows)
    assert count_shuffles(labelled_df) == 0


def test_bigint_input_keeps_precision_when_column_contains_nulls(spark):
    ids_df = create_df(spark, "id BIGINT", (2**60 + 1,), (None,))
    labelled_df = label_rows(ids_df, "id", lambda value: [(str(value), 1.0)])
    assert_rows_equal(
        labelled_df.select("labels"), [([str(2**60 + 1)],), ([NO_LABELS],)]
    )


def test_repeated_value_is_labelled_once_per_task_even_with_downstream_filter(spark):
    call_count = spark.sparkContext.accumulator(0)

    def labeller(_):
        call_count.add(1)
        return [("Bird", 1.0)]

    urls_df = spark.range(0, 50_000, numPartitions=2).selectExpr("string(id % 3) AS u")
    birds_df = label_rows(urls_df, "u", labeller).where(
        array_contains("labels", "Bird")
    )
    assert birds_df.agg(F.sum(size("labels"))).first()[0] == 50_000
    assert call_count.value == 6


def test_tasks_option_repartitions_rows_evenly(spark):
    urls_df = create_df(spark, "url STRING", *[("same",)] * 40)
    assert (
        get_partition_sizes(label_rows(urls_df, "url", lambda _: [], tasks=4))
        == [10] * 4
    )
