"""Tests for literal splitting, quoted list formatting and stop words."""

import ast

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql.functions import col

from stowage.functions.text import (
    ENGLISH_STOP_WORDS,
    format_quoted_list,
    split_on_literal,
)
from tests.support import evaluate


def test_split_treats_separator_as_literal_and_keeps_empty_strings(spark):
    texts = ["a|b", "|a||", "", "a.b", "a\\b"]
    for separator in ("|", ".", "\\", "||"):
        actual = evaluate(spark, split_on_literal(col("x"), separator), "STRING", texts)
        assert actual == [text.split(separator) for text in texts]


def test_quoted_list_round_trips_as_python_literal(spark):
    lists = [[], ["Bird", "Sky"], ["Bird's nest", "a\\b"]]
    formatted = evaluate(spark, format_quoted_list(col("x")), "ARRAY<STRING>", lists)
    assert formatted[1] == "['Bird', 'Sky']"
    assert list(map(ast.literal_eval, formatted)) == lists


def test_stop_words_match_spark_defaults(spark):
    assert list(ENGLISH_STOP_WORDS) == sorted(
        StopWordsRemover.loadDefaultStopWords("english")
    )
