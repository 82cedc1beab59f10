"""Invariant checks for jobs whose results cannot be expressed as a reference SQL query."""

import math
import re
from collections import Counter
from itertools import groupby, pairwise
from statistics import fmean

import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stowage import read_table
from stowage.jobs import counties, images, loading, scans, stories, streams, typed_rows
from stowage.jobs.dataset import source
from stowage.ml.holdout import HELD_OUT_BUCKETS
from stowage.ml.text import TERM_BUCKETS, area_under_roc
from stowage.operators.logical_types import get_logical_types
from tests.support import (
    NO_COALESCE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_rows,
    settings,
    query_duckdb_rows,
)


def test_county_profile_has_exact_stats_and_approximate_quartiles(spark, data_dir):
    profile = collect_rows(counties.report_profile(spark, str(data_dir)))
    assert [row[0] for row in profile] == list(counties.MEASURES)
    for name, count, mean, stddev, min_value, *quartiles, max_value in profile:
        aggregates = (
            f"count({name}), avg({name}), stddev({name}), min({name}), max({name})"
        )
        expected = query_duckdb_rows(
            f"SELECT {aggregates} FROM county_reports", data_dir
        )
        assert_rows_equal([(count, mean, stddev, min_value, max_value)], expected)
        sorted_values_sql = (
            f"SELECT {name} FROM county_reports WHERE {name} IS NOT NULL ORDER BY 1"
        )
        values = [
            value for (value,) in query_duckdb_rows(sorted_values_sql, data_dir)
        ] or [None]
        for quartile, fraction in zip(quartiles, (0.25, 0.5, 0.75)):
            ranks = (
                rank for rank, value in enumerate(values, start=1) if value == quartile
            )
            assert (
                min(abs(rank - fraction * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_preview_returns_up_to_ten_distinct_matching_rows(spark, data_dir):
    preview_rows = collect_rows(images.preview(spark, str(data_dir)))
    all_rows = query_duckdb_rows(
        "SELECT image_id, original_url, title, license FROM images", data_dir
    )
    matching_rows = [row for row in all_rows if row[-1] == images.OPEN_LICENSE]
    assert len(set(preview_rows)) == len(preview_rows) == min(10, len(matching_rows))
    assert set(preview_rows) <= set(matching_rows)


def test_sliced_scan_counts_all_rows_in_at_most_five_balanced_slices(spark, data_dir):
    ((num_rows, num_subscribers, num_slices, max_slice_rows),) = collect_rows(
        scans.sliced_scan(spark, str(data_dir))
    )
    aggregates = "count(*), count(*) FILTER (subscriber_type = 'Subscriber')"
    expected = query_duckdb_rows(
        f"SELECT {aggregates} FROM bike_trips WHERE year(start_date) > 2000", data_dir
    )
    assert [(num_rows, num_subscribers)] == expected
    assert num_slices == min(num_rows, 5)
    assert max_slice_rows <= 1.1 * math.ceil(num_rows / 5)


def test_source_sizes_are_null_for_views_and_external_tables(spark, data_dir):
    sizes = collect_rows(scans.source_sizes(spark, str(data_dir)))
    count_subqueries = (
        "(SELECT count(*) FROM bike_trips), (SELECT count(*) FROM bike_stations)"
    )
    ((num_trips, num_stations),) = query_duckdb_rows(
        f"SELECT {count_subqueries}", data_dir
    )
    assert [(*row, size and size > 0) for *row, size in sizes] == [
        ("trips", "table", num_trips, True),
        ("stations", "table", num_stations, True),
        ("trips_view", "view", None, None),
        ("trips_external", "external", None, None),
    ]


def test_clustering_preserves_trips_in_sorted_non_overlapping_files(spark, data_dir):
    with settings(spark, NO_COALESCE_CONF):
        rows = sorted(
            collect_rows(loading.clustered_trips(spark, str(data_dir))),
            key=lambda r: r[-2:],
        )
    columns = "trip_id, start_station_id, start_date, duration_sec"
    assert_rows_equal(
        (row[:4] for row in rows),
        query_duckdb_rows(f"SELECT {columns} FROM bike_trips", data_dir),
    )
    sort_keys = [[(value is not None, value) for value in row[1:3]] for row in rows]
    assert all(previous <= current for previous, current in pairwise(sort_keys))
    for _, file_rows in groupby(rows, key=lambda row: row[-2]):
        assert all(row[-1] == index for index, row in enumerate(file_rows))


def get_story_labels(data_dir):
    return query_duckdb_rows(
        "SELECT id, coalesce(score > 10, false)::INT FROM stories", data_dir
    )


def test_train_test_split_assigns_each_story_a_label_and_one_bucket(spark, data_dir):
    result = stories.training_and_test_sets(spark, str(data_dir))
    rows = collect_rows(result)
    assert_rows_equal((row[:2] for row in rows), get_story_labels(data_dir))
    bucket_sizes = Counter(row[2] for row in rows)
    assert all(
        rest == [bucket in HELD_OUT_BUCKETS, bucket_sizes[bucket]]
        for _, _, bucket, *rest in rows
    )
    for labels in ({0}, {1}, {0, 1}):
        held_out_flags = [row[3] for row in rows if row[1] in labels]
        assert abs(sum(held_out_flags) - len(held_out_flags) / 10) <= 1.5 * math.sqrt(
            len(held_out_flags)
        )
    assert_rows_equal(result, rows)


def test_published_split_covers_all_stories_and_omits_test_labels(
    spark, test_data, table
):
    stories_df = source(spark, str(test_data / "sf0.001"), "stories")
    stories.publish_split(stories_df, table)
    train_df, test_df = (
        read_table(spark, f"{table}_{name}") for name in ("training", "test")
    )
    assert (train_df.columns, test_df.columns) == (
        ["id", "text", "label"],
        ["id", "text"],
    )
    assert_rows_equal(
        train_df.drop("label").union(test_df),
        collect_rows(stories_df.select("id", "text")),
    )


def test_term_vectors_count_every_token(spark, data_dir):
    result = stories.stored_term_vectors(spark, str(data_dir))
    texts = query_duckdb_rows("SELECT id, coalesce(text, '') FROM stories", data_dir)
    tokens_by_id = {
        story_id: re.findall(r"\S+", text.lower(), re.ASCII) for story_id, text in texts
    }
    rows = collect_rows(result)
    assert_rows_equal(
        (row[:3] for row in rows),
        [
            (story_id, TERM_BUCKETS, len(tokens))
            for story_id, tokens in tokens_by_id.items()
        ],
    )
    assert all(
        bool(total) <= nonzero <= len(set(tokens_by_id[story_id]))
        for story_id, _, total, nonzero in rows
    )
    assert sum(row[3] for row in rows) >= 0.95 * sum(
        len(set(tokens)) for tokens in tokens_by_id.values()
    )
    assert (
        spark.read.parquet(*result.inputFiles()).schema["terms"].dataType == VectorUDT()
    )


def test_both_models_score_all_eligible_stories(spark, data_dir):
    classified = collect_rows(stories.classified_stories(spark, str(data_dir)))
    assert_rows_equal((row[:2] for row in classified), get_story_labels(data_dir))
    scored = collect_rows(stories.new_story_scores(spark, str(data_dir)))
    new_story_ids = query_duckdb_rows(
        "SELECT id FROM stories WHERE year(posted_at) >= 2020", data_dir
    )
    assert_rows_equal((row[:1] for row in scored), new_story_ids)
    for *_, probability, prediction in classified + scored:
        assert 0 <= probability <= 1
        assert prediction == (probability > 0.5)


def test_classifier_is_accurate_on_holdout_set_without_label_leakage(
    spark, test_data, table, folder
):
    stories_df = source(spark, str(test_data / "sf0.1"), "stories")
    stories.train_and_test(stories_df, folder, table, f"{table}_hits")
    predictions_df = read_table(spark, table)
    assert area_under_roc(predictions_df.where("NOT held_out")) >= 0.9
    assert area_under_roc(predictions_df.where("held_out")) >= 0.9
    positives_df = predictions_df.where("held_out AND prediction = 1").select(
        "id", "probability"
    )
    assert_rows_equal(read_table(spark, f"{table}_hits"), collect_rows(positives_df))

    inverted_score = when(col("held_out"), 20 - col("score")).otherwise(col("score"))
    inverted_df = stories_df.join(
        predictions_df.select("id", "held_out"), "id"
    ).withColumn("score", inverted_score)
    stories.train_and_test(inverted_df, f"{folder}_2", f"{table}_2", f"{table}_2_hits")
    retrained_probabilities = dict(
        read_table(spark, f"{table}_2").select("id", "probability").collect()
    )
    assert retrained_probabilities == pytest.approx(
        dict(predictions_df.select("id", "probability").collect())
    )


def test_quality_metrics_match_manual_calculation(spark):
    training_samples = [(1, 0.9), (1, 0.6), (0, 0.7), (1, 0.4), (0, 0.4), (1, 0.1)]
    rows = [(False, label, p, int(p > 0.5)) for label, p in training_samples] + [
        (True, 0, 0.2, 0)
    ]
    schema = "held_out BOOLEAN, label INT, probability DOUBLE, prediction INT"
    positives, negatives = (
        [p for label, p in training_samples if label == target] for target in (1, 0)
    )
    auc = fmean((p > q) + (p == q) / 2 for p in positives for q in negatives)
    expected = [(False, 6, 4, 2 / 3, 0.5, auc), (True, 1, 0, None, None, None)]
    assert_rows_equal(
        stories.compute_quality_metrics(create_df(spark, schema, *rows)), expected
    )


def test_quality_report_covers_all_stories(spark, data_dir):
    report = stories.classifier_quality(spark, str(data_dir)).collect()
    labels = [label for _, label in get_story_labels(data_dir)]
    assert sum(row.n_stories for row in report) == len(labels)
    assert sum(row.n_popular for row in report) == sum(labels)


def test_saved_model_is_accurate_on_new_stories(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    labeled_df = stories.with_label(source(spark, data_dir, "stories"))
    assert (
        area_under_roc(stories.new_story_scores(spark, data_dir).join(labeled_df, "id"))
        >= 0.9
    )


def test_compaction_preserves_events_and_reduces_file_count(
    spark, data_dir, warehouses
):
    counts_df = streams.compacted_events(spark, str(data_dir))
    assert_matches_sql(
        counts_df.select(counts_df.columns[:4]),
        streams.DAILY_EVENT_COUNTS_SQL,
        data_dir,
    )
    if data_dir == warehouses["sample"]:
        files_before, files_after = counts_df.agg(
            F.sum("files_before"), F.sum("files_after")
        ).first()
        assert files_after < files_before


def test_restored_table_preserves_values_and_logical_types(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(typed_rows, "ROWS_PER_FILE", 100)
    restored_df = typed_rows.restored_rows(spark, str(data_dir))
    assert_matches_sql(
        restored_df.drop("file_name"), typed_rows.RESTORED_VALUES_SQL, data_dir
    )
    assert get_logical_types(restored_df.schema) == dict.fromkeys(
        typed_rows.WIDE_COLUMNS, "wide_decimal"
    )
    assert restored_df.groupBy("file_name").count().where("count > 100").isEmpty()
