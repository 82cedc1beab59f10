"""Word count jobs over ``corpus_words``, which has one row per case-sensitive word and work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from stowage.functions.text import ENGLISH_STOP_WORDS
from stowage.jobs.dataset import source, register_source_table
from stowage.operators.aggregates import group_sums, top_per_group
from stowage.operators.filters import remove_stop_words
from stowage.operators.ordering import top_k
from stowage.scratch import scratch_path, scratch_table
from stowage.sinks.files import export_files
from stowage.sinks.table import write_table
from stowage.sources.external import read_files
from stowage.sources.tables import read_table

TOTALS_SCHEMA = "word STRING, total BIGINT"
TOP_WORDS = 20

_COUNTABLE_WORDS_FILTER = "word_count > 0 AND NOT contains(word, '\\'')"
_STOP_LIST_SQL = ", ".join(
    "'" + word.replace("'", "''") + "'" for word in ENGLISH_STOP_WORDS
)


def _sum_word_counts(words_df: DataFrame) -> DataFrame:
    return group_sums(words_df, ["word"], ["word_count"]).withColumnRenamed(
        "word_count", "total"
    )


def export_word_ranking(spark: SparkSession, table: str, folder: str) -> None:
    """Write the total count of each word without an apostrophe to CSV, most frequent first.

    The word is part of the sort key to avoid skew: most words share the lowest totals, so sorting
    by total alone would put them all in one partition.
    """
    words_df = read_table(
        spark, table, where=_COUNTABLE_WORDS_FILTER, columns=["word", "word_count"]
    )
    export_files(
        _sum_word_counts(words_df).orderBy(desc("total"), "word"),
        folder,
        "csv",
        quoteAll=True,
    )


def export_word_total(spark: SparkSession, table: str, word: str, folder: str) -> None:
    """Write the total count of one word across all works to a single CSV file."""
    word_filter = (col("word") == word) & (col("word_count") > 0)
    words_df = read_table(
        spark, table, where=word_filter, columns=["word", "word_count"]
    )
    export_files(_sum_word_counts(words_df), folder, "csv", single_file=True)


def store_word_counts(spark: SparkSession, table: str, output_table: str) -> None:
    """Write the total count of each word to a new table. Fails if that table already exists."""
    write_table(
        group_sums(read_table(spark, table), ["word"], ["word_count"]), output_table
    )


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the words into a table and return the 20 most frequent without an apostrophe.

    This is the minimal end-to-end use of the library: a write, a read with predicate pushdown and
    column pruning, one shuffle and a top-k.
    """
    table = scratch_table(spark, "words")
    write_table(source(spark, data_dir, "corpus_words"), table)
    words_df = read_table(
        spark, table, where=_COUNTABLE_WORDS_FILTER, columns=["word", "word_count"]
    )
    return top_k(_sum_word_counts(words_df), [desc("total"), "word"], TOP_WORDS)


TOP_WORDS_SQL = """
SELECT word, sum(word_count)::BIGINT AS total FROM corpus_words
WHERE word_count > 0 AND NOT contains(word, '''')
GROUP BY word ORDER BY total DESC, word LIMIT 20
"""


def word_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full word ranking to CSV and read it back.

    The round trip shows that words containing commas, quotes or backslashes reach downstream
    systems unchanged.
    """
    folder = scratch_path(spark, "word_ranking")
    export_word_ranking(
        spark, register_source_table(spark, data_dir, "corpus_words"), folder
    )
    return read_files(spark, folder, "csv", TOTALS_SCHEMA)


WORD_RANKING_SQL = """
SELECT word, sum(word_count)::BIGINT AS total FROM corpus_words
WHERE word_count > 0 AND NOT contains(word, '''') GROUP BY word
"""


def one_word_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the total count of the word "spark" to CSV and read it back.

    Consumers always get exactly one file, which is empty if the word does not occur.
    """
    folder = scratch_path(spark, "word_total")
    export_word_total(
        spark, register_source_table(spark, data_dir, "corpus_words"), "spark", folder
    )
    return read_files(spark, folder, "csv", TOTALS_SCHEMA)


ONE_WORD_TOTAL_SQL = """
SELECT word, sum(word_count)::BIGINT AS total FROM corpus_words
WHERE word = 'spark' AND word_count > 0 GROUP BY word
"""


def word_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the count of every word in a new table and return its rows.

    Zero and negative counts are included, so the new table sums to the same total as its source.
    """
    output_table = scratch_table(spark, "word_counts")
    store_word_counts(
        spark, register_source_table(spark, data_dir, "corpus_words"), output_table
    )
    return read_table(spark, output_table)


WORD_COUNT_TABLE_SQL = """
SELECT word, sum(word_count)::BIGINT AS word_count FROM corpus_words GROUP BY word
"""


def content_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count of each lowercased word, excluding stop words.

    Removing stop words makes the ranking reflect the subject matter of the works.
    """
    return _sum_word_counts(
        remove_stop_words(source(spark, data_dir, "corpus_words"), "word")
    )


CONTENT_WORD_TOTALS_SQL = f"""
SELECT lower(word) AS word, sum(word_count)::BIGINT AS total FROM corpus_words
WHERE lower(word) NOT IN ({_STOP_LIST_SQL}) GROUP BY 1
"""


def top_word_of_each_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's most frequent non-stop word, breaking ties by word in descending order.

    Case variants are lowercased but not merged, so each is ranked by its own count. Each task
    shuffles only its top row per work, regardless of the size of the work.
    """
    words_df = source(spark, data_dir, "corpus_words").select(
        "corpus", "word", "word_count"
    )
    return top_per_group(
        remove_stop_words(words_df, "word"), ["corpus"], ["word_count", "word"]
    )


TOP_WORD_OF_EACH_WORK_SQL = f"""
SELECT * FROM (SELECT corpus, lower(word) AS word, word_count FROM corpus_words)
WHERE word NOT IN ({_STOP_LIST_SQL})
QUALIFY row_number() OVER (PARTITION BY corpus ORDER BY word_count DESC, word DESC) = 1
"""


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct words that sort at or after "a" and contain no apostrophe.

    The comparison is case-sensitive, so capitalised names and most punctuation are excluded.
    """
    word = col("word")
    words_df = source(spark, data_dir, "corpus_words").select(word)
    return words_df.where((word >= "a") & ~word.contains("'")).distinct()


VOCABULARY_SQL = """
SELECT DISTINCT word FROM corpus_words WHERE word >= 'a' AND NOT contains(word, '''')
"""
