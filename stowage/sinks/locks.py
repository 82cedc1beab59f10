"""Per-table write locks within a single application.

Concurrent Spark writes to a table share a temporary folder, which the first to finish deletes.
These locks therefore serialize writes across threads and streams. Writes from separate
applications must be serialized by their scheduler.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock, RLock
from weakref import WeakValueDictionary

from pyspark.sql import SparkSession

from stowage.catalog import Table, get_table, parse_table_name
from stowage.sinks.pending import finish_pending_replacement

_locks: WeakValueDictionary[tuple[str, str], AbstractContextManager] = (
    WeakValueDictionary()
)
_registry_lock = Lock()


def table_write_lock(spark: SparkSession, name: str) -> AbstractContextManager:
    """Return the table's reentrant lock. Hold it from table lookup until the write completes."""
    lock_key = parse_table_name(spark, name.lower())
    with _registry_lock:
        return _locks.setdefault(lock_key, RLock())


@contextmanager
def table_to_change(spark: SparkSession, name: str) -> Iterator[Table]:
    """Yield an existing writable table while holding its write lock.

    The file listing is refreshed first, since a rewrite based on a stale listing would lose
    rows added by other writers.
    """
    with table_write_lock(spark, name):
        table = finish_pending_replacement(get_table(spark, name).writable())
        spark.catalog.refreshTable(table.storage)
        yield table
