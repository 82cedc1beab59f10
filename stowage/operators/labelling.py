"""Apply a user-supplied labelling function, such as a model or service call, to a table."""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stowage.sqltext import column

Labeller = Callable[[str], Iterable[tuple[str, float]]]

# Fallback label for rows with no score above the threshold.
NO_LABELS = "No labels detected"

_LABEL_CACHE_SIZE = 65_536


def label_rows(
    df: DataFrame,
    input_col: str,
    labeller: Labeller,
    threshold: float = 0.9,
    tasks: int | None = None,
) -> DataFrame:
    """Add a ``labels`` column with the labels that score strictly above ``threshold``.

    ``labeller`` takes a value of ``input_col`` and returns ``(label, score)`` pairs, whose order
    is preserved. Rows with a null value or no label above the threshold get the single label
    ``No labels detected``.

    Rows are labelled without a shuffle, so frequent values cause no skew, and a per-task LRU
    cache avoids repeated calls for them. If the labeller is too slow for one task to process a
    whole file split, set ``tasks`` to repartition the rows first.
    """

    @arrow_udf("array<string>")
    def label_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(_LABEL_CACHE_SIZE)
        def get_labels(value: str | None) -> list[str]:
            predictions = () if value is None else labeller(value)
            return [label for label, score in predictions if score > threshold] or [
                NO_LABELS
            ]

        for batch in batches:
            yield pa.array(map(get_labels, batch.to_pylist()), pa.list_(pa.string()))

    input_df = df.repartition(tasks) if tasks else df
    # Mark the UDF nondeterministic so that a filter on the labels does not evaluate it again.
    return input_df.withColumn(
        "labels", label_batches.asNondeterministic()(column(input_col))
    )
