"""Pivot columns generated from data values, such as one per category or group.

Only the pivot keys are collected to the driver, and their number is capped by the column limit.
Each pivot column gets a sanitized, unique name and stores its exact key in its description.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stowage.errors import TooManyColumnsError
from stowage.sqltext import column, quote

MAX_COLUMNS = 10_000

_PIVOT_KEY_PREFIX = "stands for "

PivotKey = tuple[str, ...]


@dataclass(frozen=True)
class PivotColumn:
    """A pivot column, defined by its 1-based position (``number``) and pivot key (``origin``)."""

    number: int
    origin: PivotKey

    @property
    def name(self) -> str:
        """A catalog-safe column name. The numeric suffix avoids collisions between similar keys."""
        return (
            f"{re.sub('[^0-9A-Za-z]+', '_', '_'.join(self.origin))[:100]}_{self.number}"
        )

    @property
    def description(self) -> str:
        """The pivot key, serialized so that :func:`get_pivot_keys` can recover it exactly."""
        return _PIVOT_KEY_PREFIX + json.dumps(self.origin, ensure_ascii=False)


def collect_pivot_keys(keys_df: DataFrame) -> list[PivotKey]:
    """Collect sorted pivot keys from a DataFrame with one row of strings per pivot column."""
    rows = (
        keys_df.orderBy(*map(column, keys_df.columns)).limit(MAX_COLUMNS + 1).collect()
    )
    if len(rows) > MAX_COLUMNS:
        raise TooManyColumnsError(
            f"this would take over {MAX_COLUMNS} columns; keep the long form"
        )
    return [tuple(row) for row in rows]


def build_pivot_columns(pivot_keys: Iterable[PivotKey]) -> tuple[PivotColumn, ...]:
    """Build one pivot column per key, numbered in the given order."""
    return tuple(
        PivotColumn(number, key) for number, key in enumerate(pivot_keys, start=1)
    )


def select_pivot_columns(
    df: DataFrame, passthrough_cols: Sequence[str], pivot_exprs: dict[PivotColumn, str]
) -> DataFrame:
    """Select ``passthrough_cols``, then each pivot column computed from its SQL expression."""
    aliased_exprs = (
        f"{sql} AS {quote(pivot_col.name)}" for pivot_col, sql in pivot_exprs.items()
    )
    wide_df = df.selectExpr(*map(quote, passthrough_cols), *aliased_exprs)
    schema = StructType.fromJson(wide_df.schema.jsonValue())
    for field, pivot_col in zip(schema.fields[len(passthrough_cols) :], pivot_exprs):
        field.metadata = dict.fromkeys(
            ("comment", "description"), pivot_col.description
        )
    return wide_df.to(schema)


def get_pivot_keys(df: DataFrame) -> dict[str, PivotKey]:
    """Read the pivot keys, in column order, from comments that persist in tables and views."""
    comments = {field.name: field.metadata.get("comment", "") for field in df.schema}
    return {
        name: tuple(json.loads(comment.removeprefix(_PIVOT_KEY_PREFIX)))
        for name, comment in comments.items()
        if comment.startswith(_PIVOT_KEY_PREFIX + '["')
    }
