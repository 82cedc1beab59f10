"""Time partitioning: one partition per UTC hour, day, month or year.

A partitioned table has one extra column, ``_partition_id``, which holds the period as
``yyyyMMddHH``, ``yyyyMMdd``, ``yyyyMM`` or ``yyyy``. Ids sort chronologically, so a time range
maps to a range of ids. Rows with a null time go to the null partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    floor,
    lit,
    lpad,
    make_date,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from stowage.errors import DefinitionError, reject
from stowage.functions import times
from stowage.sqltext import column

PARTITION_ID = "_partition_id"

# Name of the null partition in directory paths and in the catalog.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Pseudo columns that expose the load time of an ingestion-time partitioned table.
PARTITION_TIME = "_PARTITIONTIME"
PARTITION_DATE = "_PARTITIONDATE"

_ID_LENGTH = {"HOUR": 10, "DAY": 8, "MONTH": 6, "YEAR": 4}
_FIRST_HOUR = "0001010100"

# (1-based position, length) of the year, month, day and hour in a partition id.
_ID_PARTS = ((1, 4), (5, 2), (7, 2), (9, 2))

DateOrDatetime = date | datetime
TimeRange = tuple[DateOrDatetime | None, DateOrDatetime | None]


@dataclass(frozen=True)
class TimePartitioning:
    """Time partitioning configuration for a table.

    :param field: a top-level date or timestamp column. If omitted, rows are partitioned by
        ingestion time.
    :param unit: ``HOUR``, ``DAY``, ``MONTH`` or ``YEAR``.
    :param expiration: how long a partition is retained, measured from the start of its period.
    :param require_filter: reject reads that have no partition filter.
    """

    field: str | None = None
    unit: str = "DAY"
    expiration: timedelta | None = None
    require_filter: bool = False

    def __post_init__(self) -> None:
        if self.unit not in _ID_LENGTH:
            raise DefinitionError(
                f"unknown unit {self.unit!r}; use one of {list(_ID_LENGTH)}"
            )
        if self.expiration is not None and self.expiration < timedelta(milliseconds=1):
            raise DefinitionError("a partition must live for at least a millisecond")

    def check(self, schema: StructType) -> None:
        """Raise ``DefinitionError`` if this partitioning is incompatible with ``schema``."""
        if self.field is None:
            return
        dtype = schema[self.field].dataType if self.field in schema.names else None
        if not isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
            raise DefinitionError(
                f"{self.field} is not a top-level date or timestamp column"
            )
        if isinstance(dtype, DateType) and self.unit == "HOUR":
            raise DefinitionError(
                f"{self.field} is a date and has no hours to partition by"
            )

    def id_at(self, moment: DateOrDatetime) -> str:
        """Return the id of the partition that contains ``moment``."""
        utc_time = times.as_utc(moment)
        return f"{utc_time.year:04d}{utc_time:%m%d%H}"[: _ID_LENGTH[self.unit]]

    def start_of(self, partition_id: str) -> datetime:
        """Return a partition's start time. Raises if the id is invalid for the unit."""
        padded_id = partition_id + _FIRST_HOUR[len(partition_id) :]
        try:
            start = datetime.strptime(padded_id, "%Y%m%d%H").replace(tzinfo=UTC)
        except ValueError:
            start = None
        if start is None or self.id_at(start) != partition_id:
            raise DefinitionError(
                f"{partition_id!r} is not the id of a {self.unit} partition"
            )
        return start

    def id_of(self, value: Column, dtype: DataType) -> Column:
        """Return the partition id expression for a date or timestamp column."""
        if isinstance(dtype, TimestampType):
            day = times.utc_date(value)
            hour = floor(times.time_of_day(value) / times.MICROS_PER_HOUR)
        else:
            day, hour = value.cast("date"), F.hour(value)
        length = _ID_LENGTH[self.unit]
        numeric_id = year = F.year(day).cast("long")
        for part in (F.month(day), dayofmonth(day), hour)[: (length - 4) // 2]:
            numeric_id = numeric_id * 100 + part
        return when(
            ~year.between(1, 9999),
            reject("a partition time lies outside the years 1 to 9999"),
        ).otherwise(lpad(numeric_id.cast("string"), length, "0"))

    def start(self) -> Column:
        """Return the start time of each stored row's partition."""
        padded_id = concat(col(PARTITION_ID), lit(_FIRST_HOUR[_ID_LENGTH[self.unit] :]))
        year, month, day, hour = (
            substring(padded_id, position, length).cast("int")
            for position, length in _ID_PARTS
        )
        return times.at_time_of_day(
            make_date(year, month, day), hour * times.MICROS_PER_HOUR
        )

    def expiry(self) -> Column:
        """Return the expiration time of each stored row's partition, or null if it has none."""
        ttl_micros = (
            times.timedelta_to_micros(self.expiration) if self.expiration else None
        )
        return timestamp_micros(unix_micros(self.start()) + ttl_micros)

    def last_expired_id(self, now: datetime | None) -> str | None:
        """Return the latest expired partition id, or None if no partition can have expired."""
        now = times.resolve_now(now)
        if self.expiration is None or self.expiration > now - times.as_utc(
            datetime.min
        ):
            return None
        return self.id_at(now - self.expiration)

    def is_live(self, now: datetime | None) -> Column:
        """Return a predicate for unexpired partitions. The null partition never expires."""
        expired_id = self.last_expired_id(now)
        partition_id = col(PARTITION_ID)
        return (
            partition_id.isNull() | (partition_id > expired_id)
            if expired_id
            else lit(True)
        )

    def pseudo_columns(self) -> dict[str, str]:
        """Return the SQL for each ingestion-time pseudo column; empty if ``field`` is set."""
        if self.field:
            return {}
        padded_id = f"concat({PARTITION_ID}, '{_FIRST_HOUR[_ID_LENGTH[self.unit] :]}')"
        *ymd, hour = (
            f"int(substr({padded_id}, {pos}, {length}))" for pos, length in _ID_PARTS
        )
        return {
            PARTITION_TIME: f"make_timestamp_ltz({', '.join(ymd)}, {hour}, 0, 0, 'UTC')",
            PARTITION_DATE: f"make_date({', '.join(ymd)})",
        }

    def overlapping(self, period: TimeRange) -> Column:
        """Return a predicate for partitions overlapping ``[start, end)``. One bound may be None."""
        start, end = period
        if start is None and end is None:
            raise DefinitionError("a period needs a start or an end")
        predicate = lit(True)
        if start is not None:
            predicate &= col(PARTITION_ID) >= self.id_at(start)
        if end is not None:
            inclusive_end = times.as_utc(end) - timedelta(microseconds=1)
            predicate &= col(PARTITION_ID) <= self.id_at(inclusive_end)
        return predicate

    def within(self, period: TimeRange, schema: StructType) -> Column:
        """Return a predicate for stored rows whose time is in ``[start, end)``.

        The condition on the id enables partition pruning. The condition on the time applies
        the exact bounds within the first and last partitions.
        """
        start, end = period
        time_col, to_bound = self.start(), times.instant
        if self.field:
            time_col = column(self.field)
            if not isinstance(schema[self.field].dataType, TimestampType):
                to_bound = _to_timestamp_ntz
        predicate = self.overlapping(period)
        if start is not None:
            predicate &= time_col >= to_bound(start)
        if end is not None:
            predicate &= time_col < to_bound(end)
        return predicate


def _to_timestamp_ntz(moment: DateOrDatetime) -> Column:
    return times.to_local_datetime(times.instant(moment))
