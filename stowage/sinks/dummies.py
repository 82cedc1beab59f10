"""Publishing dummy-encoded (one-hot) data as a view over a compact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stowage.operators.dummies import DummyEncoding
from stowage.sinks.table import write_table
from stowage.sqltext import quote_literal, quote


def write_dummies(
    df: DataFrame,
    wide_name: str,
    narrow_name: str,
    columns: Sequence[str] | None = None,
) -> None:
    """Publish ``df`` as the view ``wide_name``, with one 0/1 indicator column per category.

    Materializing the indicators would store hundreds of zeros per input value. Instead, the
    table ``narrow_name`` stores only the index of the active indicator for each encoded column,
    and the view expands those indices. Queries compute only the indicators they select.
    """
    encoding = DummyEncoding.find(df, columns)
    write_table(encoding.narrow(df), narrow_name)
    passthrough = [quote(name) for name in df.columns if name not in encoding.columns]
    indicators = encoding.cells()
    column_defs = passthrough + [
        f"{quote(c.name)} COMMENT {quote_literal(c.description)}" for c in indicators
    ]
    select_exprs = passthrough + [
        f"{sql} AS {quote(c.name)}" for c, sql in indicators.items()
    ]
    query = f"SELECT {', '.join(select_exprs)} FROM {narrow_name}"
    df.sparkSession.sql(
        f"CREATE VIEW {wide_name} ({', '.join(column_defs)}) AS {query}"
    )
