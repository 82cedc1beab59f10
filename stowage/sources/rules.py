"""Partition expiration, pruning and required filters, shared by table, view and SQL reads."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from stowage.catalog import Table, get_table, get_public_name
from stowage.errors import PartitionFilterRequiredError
from stowage.functions.predicates import any_of
from stowage.plans import scans
from stowage.plans.definition import mark_system_columns


def resolve_with_fresh_files(
    build_df: Callable[[], DataFrame],
) -> tuple[DataFrame, list[Table]]:
    """Resolve a view or query on fresh file listings. Return it with the tables it scans."""
    df = build_df()
    tables = [get_table(df.sparkSession, name) for name in scans.scanned_tables(df)]
    if [table for table in tables if table.refresh_if_stale()]:
        df = build_df()
    schemes = filter(None, (table.definition.partitioning for table in tables))
    uses_ingestion_time = any(scheme.field is None for scheme in schemes)
    return (mark_system_columns(df) if uses_ingestion_time else df), tables


def apply_partition_rules(
    df: DataFrame, tables: Iterable[Table], now: datetime | None
) -> DataFrame:
    """Prune partitions of ``tables`` that have expired or cannot match the filters in ``df``.

    Raises if a table requires a partition filter and any scan of it lacks one. Pruning bounds are
    computed at call time, so a predicate on the current time keeps the bounds it has now.
    """
    schemes = {
        t.storage: scheme for t in tables if (scheme := t.definition.partitioning)
    }
    scan_filters = defaultdict(list)
    table_filters = {}
    for name, condition in scans.scan_conditions(df) if schemes else ():
        if name in schemes:
            scan_filters[name].append(
                scans.partitions_allowed(condition, schemes[name])
            )
    for name, scheme in schemes.items():
        all_scans_filtered = all(
            predicate is not None for predicate in scan_filters[name]
        )
        if scheme.require_filter and not all_scans_filtered:
            raise PartitionFilterRequiredError(
                f"a read of {get_public_name(name)} must restrict {scheme.field or 'the load time'}"
            )
        if all_scans_filtered and scan_filters[name]:
            table_filters[name] = scheme.is_live(now) & any_of(scan_filters[name])
        elif scheme.expiration:
            table_filters[name] = scheme.is_live(now)
    return scans.restrict_scans(df, table_filters) if table_filters else df
