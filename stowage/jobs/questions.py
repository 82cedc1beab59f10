"""Reports on the ``questions`` table of forum posts."""

from __future__ import annotations

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    count,
    get,
    hour,
    length,
    lower,
    struct,
    when,
    year,
)

from stowage.functions.predicates import compare
from stowage.functions.text import split_on_literal
from stowage.functions.times import to_local_datetime
from stowage.jobs.dataset import source
from stowage.operators.aggregates import top_tokens

TAG_SEPARATOR = "|"


def most_used_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags since 2014. Tags are not normalized, and empty strings are counted.

    The filter compares against a timestamp instead of extracting the year from each row, so
    predicate pushdown can skip older row groups.
    """
    questions_df = source(spark, data_dir, "questions")
    recent_df = questions_df.where(compare("creation_date", ">=", datetime(2014, 1, 1)))
    return top_tokens(recent_df, "tags", TAG_SEPARATOR, 10).toDF("tag", "c")


MOST_USED_TAGS_SQL = """
SELECT tag, count(*) AS c
FROM (SELECT unnest(string_split(tags, '|')) AS tag FROM questions
      WHERE creation_date >= TIMESTAMPTZ '2014-01-01 00:00:00+00')
GROUP BY tag ORDER BY c DESC, tag LIMIT 10
"""


def count_by_local_hour(
    questions_df: DataFrame, time_zone: str, start_date: str
) -> DataFrame:
    """Count questions by year and hour in ``time_zone``, on or after the local ``start_date``.

    Local midnight is converted to a timestamp first so the filter can be pushed down to the scan.
    """
    start_time = datetime.combine(
        date.fromisoformat(start_date), time(), ZoneInfo(time_zone)
    )
    recent_df = questions_df.where(compare("creation_date", ">=", start_time))
    local_df = recent_df.select(
        to_local_datetime(col("creation_date"), time_zone).alias("asked")
    )
    return local_df.groupBy(
        year("asked").alias("local_year"), hour("asked").alias("local_hour")
    ).agg(
        count("*").alias("n_questions"), F.min("asked").cast("date").alias("first_day")
    )


def new_york_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions since 2014 by year and hour of day in New York time.

    Local time tracks working hours, which shift in UTC with each daylight saving time transition.
    """
    questions_df = source(spark, data_dir, "questions")
    return count_by_local_hour(questions_df, "America/New_York", "2014-01-01")


NEW_YORK_ACTIVITY_SQL = """
SELECT year(asked)::INT AS local_year, hour(asked)::INT AS local_hour,
       count(*) AS n_questions, min(asked::DATE) AS first_day
FROM (SELECT creation_date AT TIME ZONE 'America/New_York' AS asked FROM questions)
WHERE asked::DATE >= DATE '2014-01-01' GROUP BY ALL
"""


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's lowercase title, character and word counts, and punctuation flags."""
    title = col("title")
    return source(spark, data_dir, "questions").select(
        "id",
        lower(title).alias("lowered"),
        length(title).alias("n_characters"),
        array_size(array_remove(split_on_literal(title, " "), "")).alias("n_words"),
        title.like("%?").alias("ends_in_question_mark"),
        (~title.like("%'%")).alias("lacks_apostrophe"),
    )


TITLE_FEATURES_SQL = """
SELECT id, lower(title) AS lowered, length(title)::INT AS n_characters,
       len(regexp_extract_all(title, '[^ ]+'))::INT AS n_words,
       title LIKE '%?' AS ends_in_question_mark, title NOT LIKE '%''%' AS lacks_apostrophe
FROM questions
"""


def reception_by_leading_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions by first tag and return each group's top question ID, score and second tag.

    Questions are ranked by score, with ties broken by highest ID. Untagged questions form one group.
    """
    tags = split_on_literal(col("tags"), TAG_SEPARATOR)
    rank_key = struct("score", "id", get(tags, 1).alias("second_tag"))
    grouped = source(spark, data_dir, "questions").groupBy(
        get(tags, 0).alias("leading_tag")
    )
    return grouped.agg(
        count("*").alias("n_questions"), F.max(rank_key).alias("best")
    ).select(
        "leading_tag",
        "n_questions",
        col("best.id").alias("best_id"),
        col("best.score").alias("best_score"),
        col("best.second_tag").alias("best_second_tag"),
    )


RECEPTION_BY_LEADING_TAG_SQL = """
SELECT tags[1] AS leading_tag, count(*) OVER (PARTITION BY tags[1]) AS n_questions,
       id AS best_id, score AS best_score, tags[2] AS best_second_tag
FROM (SELECT id, score, string_split(tags, '|') AS tags FROM questions)
QUALIFY row_number() OVER (PARTITION BY tags[1] ORDER BY score DESC NULLS LAST, id DESC) = 1
"""


def popularity_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of questions scoring above 10, by view count rounded to the nearest 100.

    A null score counts as not popular. The share is expressed per thousand questions.
    """
    is_popular = when(col("score") > 10, 1).otherwise(0)
    questions_df = source(spark, data_dir, "questions")
    buckets_df = questions_df.groupBy(F.round("view_count", -2).alias("views")).agg(
        count("*").alias("n_questions"), F.sum(is_popular).alias("n_popular")
    )
    per_mille = F.round(col("n_popular") * 1000 / col("n_questions")).cast("int")
    return buckets_df.withColumn("popular_per_mille", per_mille)


POPULARITY_BY_VIEWS_SQL = """
SELECT *, round(n_popular * 1000 / n_questions)::INT AS popular_per_mille
FROM (SELECT round(view_count, -2)::BIGINT AS views, count(*) AS n_questions,
             count(*) FILTER (score > 10) AS n_popular
      FROM questions GROUP BY 1)
"""
