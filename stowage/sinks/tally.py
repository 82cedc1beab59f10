"""Row count reconciliation between a write's input and its output files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from stowage.errors import RowCountMismatchError


class WriteCounts:
    """Row counts for one write. ``declared`` is the count reported by the source, if any."""

    def __init__(self, declared: int | None = None) -> None:
        self._declared = declared
        self._passed = Observation()
        self.stored = 0

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach a row count observation to ``df``.

        Call this after the shuffle, so range sampling and map task retries don't inflate the count.
        """
        return df.observe(self._passed, count("*").alias("rows"))

    def reconcile(self, stored_count: int) -> None:
        """Raise if the stored row count differs from the observed or declared count."""
        for expected_count in (self._passed.get["rows"], self._declared):
            if expected_count not in (None, stored_count):
                raise RowCountMismatchError(
                    f"{expected_count} rows were sent, but {stored_count} were stored"
                )
        self.stored = stored_count
