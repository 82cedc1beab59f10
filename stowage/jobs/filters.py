"""Filtered reads that use predicate pushdown and column pruning."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_max, col, count

from stowage.functions.predicates import compare, is_in
from stowage.jobs.dataset import source, register_source_table
from stowage.operators.filters import match_filters
from stowage.operators.ordering import top_k_per_group
from stowage.sources.tables import read_table

_WORD_COLUMNS = ("word", "corpus", "word_count")


def _build_filter_union_sql(
    table: str, columns: str, filters: Mapping[str, str]
) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS filter_name, {columns} FROM {table} WHERE {condition}"
        for name, condition in filters.items()
    )


def comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter words with several numeric comparisons and one string comparison."""
    filters = {
        "eq": compare("word_count", "=", 4),
        "gt": compare("word_count", ">", 3),
        "ge": compare("word_count", ">=", 2),
        "lt": compare("word_count", "<", 3),
        "le": compare("word_count", "<=", 5),
        "text_ge": compare("word", ">=", "a"),
    }
    return match_filters(
        source(spark, data_dir, "corpus_words"), filters, _WORD_COLUMNS
    )


COMPARISONS_SQL = _build_filter_union_sql(
    "corpus_words",
    "word, corpus, word_count",
    {
        "eq": "word_count = 4",
        "gt": "word_count > 3",
        "ge": "word_count >= 2",
        "lt": "word_count < 3",
        "le": "word_count <= 5",
        "text_ge": "word >= 'a'",
    },
)


def list_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter questions by favourite count with IN and NOT IN. NOT IN with a null never matches."""
    in_list = is_in("favorite_count", [8, 9])
    in_list_with_null = is_in("favorite_count", [8, None])
    filters = {
        "in": in_list,
        "in_null": in_list_with_null,
        "not_in": ~in_list,
        "not_in_null": ~in_list_with_null,
    }
    return match_filters(
        source(spark, data_dir, "questions"), filters, ["id", "favorite_count"]
    )


LIST_MEMBERSHIP_SQL = _build_filter_union_sql(
    "questions",
    "id, favorite_count",
    {
        "in": "favorite_count IN (8, 9)",
        "not_in": "favorite_count NOT IN (8, 9)",
        "in_null": "favorite_count IN (8, NULL)",
        "not_in_null": "favorite_count NOT IN (8, NULL)",
    },
)

_NULL_CHECKS = {
    "no_tags": "tags IS NULL",
    "has_tags": "tags IS NOT NULL",
    "no_owner": "owner_user_id IS NULL",
    "has_owner": "owner_user_id IS NOT NULL",
}


def null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter questions with IS NULL and IS NOT NULL on the tags and owner columns."""
    questions = source(spark, data_dir, "questions")
    return match_filters(questions, _NULL_CHECKS, ["id", "tags", "owner_user_id"])


NULL_CHECKS_SQL = _build_filter_union_sql(
    "questions", "id, tags, owner_user_id", _NULL_CHECKS
)

_OR_OF_ANDS_FILTER = """
    (view_count >= 500 AND score <= 300) OR (view_count <= 800 AND favorite_count >= 230)"""
_CONDITION_TREES = {
    "tree1": """
        (view_count >= 500 OR view_count <= 70 OR view_count >= 900 OR favorite_count <= 50)
        AND (view_count >= 100 OR view_count <= 700 OR score <= 900)
        AND (view_count >= 5000 OR view_count <= 701)""",
    "tree2": _OR_OF_ANDS_FILTER,
    "tree3": """
        (view_count >= 500 OR view_count <= 70)
        AND (view_count >= 900 OR (favorite_count <= 50 AND (score >= 20 OR favorite_count > 200)))
        AND (((view_count >= 5000 OR view_count <= 701) AND (score >= 150 OR favorite_count >= 100))
          OR ((view_count >= 50 OR view_count <= 71) AND (score >= 15 OR favorite_count >= 10)))""",
    "not_tree2": f"NOT ({_OR_OF_ANDS_FILTER})",
}


def condition_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter questions with nested AND, OR and NOT predicates over three nullable columns."""
    columns = ["id", "view_count", "score", "favorite_count"]
    return match_filters(
        source(spark, data_dir, "questions"), _CONDITION_TREES, columns
    )


CONDITION_TREES_SQL = _build_filter_union_sql(
    "questions", "id, view_count, score, favorite_count", _CONDITION_TREES
)


def text_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter words by prefix, suffix or substring. Quotes, ``%`` and ``_`` match literally."""
    filters = {
        "prefix": compare("corpus", "starts with", "king"),
        "suffix": compare("corpus", "ends with", "king"),
        "substring": compare("corpus", "contains", "king"),
        "quote": compare("word", "starts with", "'"),
        "percent": compare("word", "contains", "%"),
        "underscore": compare("word", "contains", "_"),
    }
    return match_filters(
        source(spark, data_dir, "corpus_words"), filters, _WORD_COLUMNS
    )


TEXT_MATCHES_SQL = _build_filter_union_sql(
    "corpus_words",
    "word, corpus, word_count",
    {
        "prefix": "corpus LIKE 'king%'",
        "suffix": "corpus LIKE '%king'",
        "substring": "corpus LIKE '%king%'",
        "quote": "word LIKE '''%'",
        "percent": "contains(word, '%')",
        "underscore": "contains(word, '_')",
    },
)


def null_safe_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter trips with null-safe equality (``<=>``), where null equals only null."""
    filters = {
        "no_type": compare("subscriber_type", "<=>", None),
        "not_subscriber": ~compare("subscriber_type", "<=>", "Subscriber"),
        "same_station": compare("start_station_id", "<=>", col("end_station_id")),
    }
    columns = ["trip_id", "subscriber_type", "start_station_id", "end_station_id"]
    return match_filters(source(spark, data_dir, "bike_trips"), filters, columns)


NULL_SAFE_MATCHES_SQL = _build_filter_union_sql(
    "bike_trips",
    "trip_id, subscriber_type, start_station_id, end_station_id",
    {
        "no_type": "subscriber_type IS NULL",
        "not_subscriber": "subscriber_type IS DISTINCT FROM 'Subscriber'",
        "same_station": "start_station_id IS NOT DISTINCT FROM end_station_id",
    },
)


def time_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by date and timestamp literals, exact to the microsecond in any session time zone."""
    start_ts = datetime(2008, 12, 25, 15, 30)
    end_ts = datetime(2020, 1, 25, 2, 10, 10)
    filters = {
        "day_in": is_in("cal_day", [date(2020, 9, 1), date(2020, 11, 3)]),
        "day_before": compare("cal_day", "<", date(2020, 9, 1)),
        "ts_in": is_in("ts", [start_ts, end_ts]),
        "ts_range": compare("ts", ">=", start_ts) & compare("ts", "<=", end_ts),
    }
    df = source(spark, data_dir, "typed_rows")
    return match_filters(df, filters, ["row_id", "cal_day", "ts"])


TIME_MATCHES_SQL = _build_filter_union_sql(
    "typed_rows",
    "row_id, cal_day, ts",
    {
        "day_in": "cal_day IN ('2020-09-01', '2020-11-03')",
        "day_before": "cal_day < '2020-09-01'",
        "ts_in": "ts IN ('2008-12-25 15:30:00+00', '2020-01-25 02:10:10+00')",
        "ts_range": "ts BETWEEN '2008-12-25 15:30:00+00' AND '2020-01-25 02:10:10+00'",
    },
)


def nested_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events on a struct column, its nested fields and array elements."""
    filters = {
        "has_repository": compare("url", "ends with", "spark")
        & col("repository").isNotNull(),
        "popular": "repository.lang = 'Tarn' AND repository.watchers > 100",
        "topic": array_contains("repository.topics", "stream"),
        "big_commit": array_max("payload.commits.additions") > 500,
    }
    return match_filters(
        source(spark, data_dir, "repo_events"), filters, ["event_id", "url"]
    )


NESTED_MATCHES_SQL = _build_filter_union_sql(
    "repo_events",
    "event_id, url",
    {
        "has_repository": "url LIKE '%spark' AND repository IS NOT NULL",
        "popular": "repository.lang = 'Tarn' AND repository.watchers > 100",
        "topic": "list_contains(repository.topics, 'stream')",
        "big_commit": "len([c FOR c IN payload.commits IF c.additions > 500]) > 0",
    },
)


def single_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-character words in undated works, chaining a read-time and a DataFrame filter."""
    table = register_source_table(spark, data_dir, "corpus_words")
    words = read_table(spark, table, where="length(word) = 1")
    return words.where(col("corpus_date") == 0).select("word")


SINGLE_CHARACTERS_SQL = (
    "SELECT word FROM corpus_words WHERE length(word) = 1 AND corpus_date = 0"
)


def rare_or_undated_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words that occur once or belong to an undated work. Only the filter columns are read."""
    table = register_source_table(spark, data_dir, "corpus_words")
    matches = read_table(spark, table, where="word_count = 1 OR corpus_date = 0")
    return matches.agg(count("*").alias("n_rows"))


RARE_OR_UNDATED_COUNT_SQL = """
SELECT count(*) AS n_rows FROM corpus_words WHERE word_count = 1 OR corpus_date = 0
"""

_VOCABULARY_FILTERS = {
    "four_times": "word_count = 4",
    "eight_or_nine_times": "word_count IN (8, 9)",
    "counted": "word_count IS NOT NULL",
    "uncounted": "word_count IS NULL",
    "rare_and_undated": "word_count < 3 AND corpus_date = 0",
    "frequent_or_late": "word_count >= 20 OR corpus > 't'",
    "about_kings": "corpus LIKE '%king%'",
    "not_about_kings": "corpus NOT LIKE '%king%'",
}


def first_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three distinct words per filter, in sort order, as a spot check."""
    words = match_filters(
        source(spark, data_dir, "corpus_words"), _VOCABULARY_FILTERS, ["word"]
    )
    return top_k_per_group(words.distinct(), ["filter_name"], ["word"], 3)


FIRST_WORDS_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY filter_name ORDER BY word))::INT AS place
FROM (SELECT DISTINCT * FROM ({_build_filter_union_sql("corpus_words", "word", _VOCABULARY_FILTERS)}))
QUALIFY place <= 3
"""
