"""Warehouse tables on plain Spark: typed, partitioned, clustered, and safe to load and replace."""

from stowage.catalog import drop_table
from stowage.plans.partitioning import TimePartitioning
from stowage.scratch import drop_scratch
from stowage.session import get_session
from stowage.sinks.backup import export_table, restore_table
from stowage.sinks.direct import write_direct
from stowage.sinks.dummies import write_dummies
from stowage.sinks.files import export_files
from stowage.sinks.merge import merge_latest
from stowage.sinks.once import append_once
from stowage.sinks.partitions import (
    compact_partitions,
    expire_partitions,
    overwrite_partitions,
    set_expiration,
    set_filter_required,
)
from stowage.sinks.shards import write_shards
from stowage.sinks.staging import Staging
from stowage.sinks.sync import sync_latest
from stowage.sinks.table import create_table, replace_rows, write_table
from stowage.sources.external import declare_external, read_files
from stowage.sources.queries import SqlFunction, load, read_query
from stowage.sources.results import drop_expired_results, materialize_query
from stowage.sources.statistics import (
    count_rows,
    list_partitions,
    observe_scan,
    table_statistics,
)
from stowage.sources.tables import read_table
from stowage.sources.views import (
    create_materialized_view,
    create_view,
    refresh_materialized_view,
)
from stowage.sources.wildcard import read_wildcard
from stowage.streaming.json_files import read_json_stream
from stowage.streaming.replay import replay_files
from stowage.streaming.sink import stream_to_table

__all__ = [
    "SqlFunction",
    "Staging",
    "TimePartitioning",
    "append_once",
    "compact_partitions",
    "count_rows",
    "create_materialized_view",
    "create_table",
    "create_view",
    "declare_external",
    "drop_expired_results",
    "drop_scratch",
    "drop_table",
    "expire_partitions",
    "export_files",
    "export_table",
    "get_session",
    "list_partitions",
    "load",
    "materialize_query",
    "merge_latest",
    "observe_scan",
    "overwrite_partitions",
    "read_files",
    "read_json_stream",
    "read_query",
    "read_table",
    "read_wildcard",
    "refresh_materialized_view",
    "replace_rows",
    "replay_files",
    "restore_table",
    "set_expiration",
    "set_filter_required",
    "stream_to_table",
    "sync_latest",
    "table_statistics",
    "write_direct",
    "write_dummies",
    "write_shards",
    "write_table",
]
