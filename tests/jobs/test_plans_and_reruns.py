"""Tests for the scans and shuffles in job query plans, and for idempotent reruns."""

import csv
import re

import pytest

from stowage import read_table
from stowage.catalog import get_table
from stowage.jobs import (
    filters,
    images,
    packages,
    questions,
    scans,
    sql_sources,
    trips,
    words,
)
from stowage.jobs.dataset import source, register_source_table
from tests.support import (
    NO_COALESCE_CONF,
    assert_matches_sql,
    list_data_files,
    get_physical_plan,
    get_scan_details,
    settings,
    count_shuffles,
    get_table_path,
)


@pytest.fixture(scope="module")
def sample(test_data):
    return test_data / "sf0.001"


@pytest.mark.parametrize(
    ("job", "columns", "n_shuffles"),
    [
        (filters.comparisons, "word word_count corpus", 0),
        (filters.list_membership, "id favorite_count", 0),
        (filters.null_checks, "id tags owner_user_id", 0),
        (filters.condition_trees, "id score view_count favorite_count", 0),
        (filters.text_matches, "word word_count corpus", 0),
        (filters.time_matches, "row_id cal_day ts", 0),
        (filters.single_characters, "word corpus_date", 0),
        (filters.rare_or_undated_count, "word_count corpus_date", 1),
        (images.preview, "image_id original_url license title", 0),
        (questions.most_used_tags, "tags creation_date", 1),
        (questions.new_york_activity, "creation_date", 1),
        (words.vocabulary, "word", 1),
        (words.top_words, "word word_count", 1),
        (
            sql_sources.customer_minutes,
            "trip_id duration_sec start_station_id subscriber_type",
            0,
        ),
    ],
)
def test_single_scan_with_column_pruning_and_predicate_pushdown(
    spark, sample, job, columns, n_shuffles
):
    result = job(spark, str(sample))
    (read_schema,) = get_scan_details(result, "ReadSchema")
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    (pushed_filters,) = get_scan_details(result, "PushedFilters")
    assert re.sub(r"IsNotNull\(\w+\)|\W", "", pushed_filters)
    assert count_shuffles(result) == n_shuffles


def test_fields_outside_user_schema_are_pruned(spark, sample):
    (read_schema,) = get_scan_details(
        scans.events_under_own_schema(spark, str(sample)), "ReadSchema"
    )
    assert not re.search("topics|lang|url", read_schema)


def test_cached_lookups_share_one_file_scan(spark, sample):
    plan = get_physical_plan(scans.cached_lookups(spark, str(sample)))
    assert len(re.findall(r"^\(\d+\) InMemoryTableScan", plan, re.MULTILINE)) == 3
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sql_sources.notable_stations, sql_sources.NOTABLE_STATIONS_SQL),
        (packages.current_versions, packages.CURRENT_VERSIONS_SQL),
        (trips.town_report, trips.TOWN_REPORT_SQL),
    ],
    ids=["subqueries", "merge", "report"],
)
def test_joins_work_with_auto_broadcast_disabled(spark, sample, job, sql):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = job(spark, str(sample))
        assert not re.search("Broadcast|Cartesian", get_physical_plan(result))
        assert_matches_sql(result, sql, sample)


def test_backfill_shuffles_only_aggregated_rows(spark, sample):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        trips_df = source(spark, str(sample), "bike_trips")
        plan = get_physical_plan(
            trips.summarize_days_with_late_rows(trips_df, trips.SUMMARY_CUTOFF)
        )
    assert set(re.findall(r"Exchange \(\d+\)\n\W*(\w+)", plan)) == {"HashAggregate"}
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(start_date", plan)


def test_subqueries_do_not_rescan_trips(spark, sample):
    assert "bike_trips" not in get_physical_plan(
        sql_sources.notable_stations(spark, str(sample))
    )


def test_word_ranking_is_sorted_descending_across_files(spark, sample, folder):
    with settings(spark, NO_COALESCE_CONF):
        words.export_word_ranking(
            spark, register_source_table(spark, str(sample), "corpus_words"), folder
        )
    totals = []
    for path in list_data_files(folder):
        with path.open(newline="") as csv_file:
            totals += [int(total) for _, total in csv.reader(csv_file)]
    assert len(list_data_files(folder)) == 8
    assert totals == sorted(totals, reverse=True)


def test_catalogue_load_is_idempotent(spark, sample, table):
    packages_df = source(spark, str(sample), "packages")
    for _ in range(2):
        packages.load_catalogue(packages_df, table)
    assert read_table(spark, table).count() == packages_df.count()
    definition = get_table(spark, table).definition
    assert (definition.partitioning.unit, definition.cluster_by) == (
        "DAY",
        ("platform",),
    )


def test_publishing_town_report_is_idempotent(spark, sample, table):
    input_dfs = [
        source(spark, str(sample), name) for name in ("bike_trips", "bike_stations")
    ]
    for _ in range(2):
        trips.publish_town_report(*input_dfs, table)
    assert_matches_sql(read_table(spark, table), trips.TOWN_REPORT_SQL, sample)


def test_backfill_is_idempotent_and_rewrites_only_partitions_with_late_data(
    spark, sample, table
):
    trips_df = source(spark, str(sample), "bike_trips")
    trips.build_daily_summary(trips_df, table, trips.SUMMARY_CUTOFF)
    files_before = set(list_data_files(get_table_path(spark, table)))
    for _ in range(2):
        trips.backfill_daily_summary(trips_df, table, trips.SUMMARY_CUTOFF)
    summary_df = read_table(spark, table)
    assert_matches_sql(summary_df, trips.BACKFILLED_SUMMARY_SQL, sample)
    unchanged_files = files_before & set(list_data_files(get_table_path(spark, table)))
    unchanged_days_df = summary_df.where("NOT rewritten").select("trip_day").distinct()
    assert len(unchanged_files) == unchanged_days_df.count() > 0
