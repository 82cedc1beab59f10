"""Helpers for building small, synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Covers null and duplicate ids, duplicate rows, and null, blank, short or non-ASCII text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "ÉTÉ été K İ no break 😀😀 \x00 漢字 \x85"),
    (905, "the same row twice"),
    (905, "the same row twice"),
    (905, "another text under one id"),
    (None, "a text without an id"),
    (None, None),
    (-3, "ONE"),
]


def lowered(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate words by mapping the digits of random integers below ``vocabulary`` to letters."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans(string.digits, "aetnoisrhl")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digit_to_letter)
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def add_conflicting_columns(docs_df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with output or temporary column names, and one that needs quoting."""
    return docs_df.withColumns(
        dict.fromkeys(["row", "document", "a.b c", *column_names], lit("extra"))
    )


def preserves_conflicting_columns(result_df: DataFrame) -> bool:
    return {
        tuple(row) for row in result_df.select("row", "document", "`a.b c`").collect()
    } == {("extra",) * 3}
