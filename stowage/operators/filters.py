"""Row filters that go beyond a single predicate."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lower, when

from stowage.functions.predicates import Condition, any_of, as_condition
from stowage.functions.text import ENGLISH_STOP_WORDS
from stowage.sqltext import column


def match_filters(
    df: DataFrame,
    filters: Mapping[str, Condition],
    columns: Sequence[str],
    output_col: str = "filter_name",
) -> DataFrame:
    """Evaluate several named filters in one scan, returning one row per (filter, row) match.

    The result is equivalent to a union of separate reads. The filters are OR-ed and pushed down
    to the scan, so it can still skip data that matches none of them.
    """
    matched_names = array(
        *(when(as_condition(condition), name) for name, condition in filters.items())
    )
    filtered_df = df.where(any_of(filters.values()))
    return filtered_df.select(
        explode(matched_names).alias(output_col), *columns
    ).dropna(subset=output_col)


def remove_stop_words(
    df: DataFrame, col_name: str, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Lowercase a column of single words and drop rows where it is a stop word or null."""
    lowercased_df = df.withColumn(col_name, lower(column(col_name)))
    return lowercased_df.where(
        ~column(col_name).isin([word.lower() for word in stop_words])
    )
