"""Generate a small warehouse of edge cases: nulls, duplicates, ties, limits and day boundaries.

All values are synthetic. The data satisfies only the constraints that the source tables guarantee.
"""

import math
import random
from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stowage.functions.decimals import WIDE_MAX, WIDE_MIN
from stowage.jobs.images import OPEN_LICENSE
from tests.support import utc

DEFAULT_ROW_COUNT = 120

_ONE_MICROSECOND = timedelta(microseconds=1)
_TEXTS = [
    "",
    " ",
    "null",
    'a,"b"',
    "back\\slash",
    "two\r\nlines",
    "é",
    "e\u0301",
    "😀",
    "\uffef",
]
_WORDS = [
    *_TEXTS,
    "spark",
    "Spark",
    "spark ",
    "'tis",
    "it’s",
    "The",
    "100%",
    "a_b",
    "\ufeffx",
]
_DECIMALS = [
    "-0",
    "+001.500",
    "1.0000000001",
    "9" * 30,
    " 1",
    "1e3",
    ".5",
    WIDE_MIN,
    WIDE_MAX,
]
_JSON_BODIES = [
    "",
    "[]",
    '{"col1": 1}',
    '[{"col1": 2.5, "col2": [1]}, {"col2": " é"}]',
    '[{"col1": 1},',
]


def _boundary_timestamps(*timestamps):
    return [
        ts + offset
        for ts in timestamps
        for offset in (-_ONE_MICROSECOND, 0 * _ONE_MICROSECOND)
    ]


# Candidate values by field name, at any nesting depth. Other string fields draw from ``_TEXTS``.
_VALUES_BY_COLUMN = {
    "start_date": _boundary_timestamps(
        utc(2001, 1, 1), *(utc(2020, 7, day) for day in (1, 2, 3, 4, 8))
    ),
    "received_at": _boundary_timestamps(
        utc(2020, 6, 20), utc(2020, 7, 1), utc(2020, 8, 1)
    ),
    "duration_sec": [-60, 0, 1, 60, 61, 1800, 1801, 86_400, 86_401],
    "subscriber_type": ["Subscriber", "Customer", "customer", "Customer "],
    "creation_date": _boundary_timestamps(
        *(utc(year, 1, 1) for year in (999, 2010, 2012, 2014, 2016))
    )
    + _boundary_timestamps(utc(2014, 1, 1, 5), utc(2020, 3, 8, 7), utc(2020, 11, 1, 6)),
    "tags": ["", "|", "a|a", "a| b|B", "c#|c++|d|e|f|g|h|i|j"],
    "score": [-1, 0, 10, 11, 150, 301],
    "view_count": [-50, 49, 50, 70, 500, 701, 900, 5000],
    "favorite_count": [0, 8, 9, 50, 230],
    "license": [OPEN_LICENSE, OPEN_LICENSE.upper(), OPEN_LICENSE[:-1]],
    "posted_at": _boundary_timestamps(utc(2020, 1, 1)),
    "crawled_on": [date(2020, 4, 30), date(2020, 5, 1)],
    "url": ["spark", "a/spark", "spark/"],
    "lang": ["Tarn", "tarn"],
    "watchers": [100, 101],
    "topics": ["stream", "Stream"],
    "additions": [500, 501],
    "cal_day": [date(1, 1, 2), date(1582, 10, 10), date(2020, 9, 1), date(2020, 11, 3)],
    "ts": _boundary_timestamps(
        utc(1970, 1, 1), utc(2008, 12, 25, 15, 30), utc(2020, 1, 25, 2, 10, 10, 1)
    ),
    "dt": ["0001-01-01 00:00:00", "2020-02-29T10:00:00.100", "2021-02-29T10:00", "n/a"],
    "tm": [-1, 0, 86_399_999_999, 86_400_000_000],
    **dict.fromkeys(["num_text", "wide_min", "wide_max"], _DECIMALS),
    "type": [0, 1, 1],
    "body": _JSON_BODIES,
}
_VALUES_BY_TYPE = [
    (pa.types.is_integer, [0, 1, 2, 3]),
    (pa.types.is_floating, [0.0, 0.1, math.nan, -math.inf]),
    (pa.types.is_decimal, [Decimal("-0.0001"), Decimal("99999999999999.9999")]),
    (pa.types.is_boolean, [True, False]),
    (pa.types.is_binary, [b"", b"\xff\x00"]),
    (pa.types.is_date, [date(2020, 2, 29), date(2020, 3, 1)]),
    (pa.types.is_timestamp, _boundary_timestamps(utc(2020, 1, 1), utc(2020, 3, 1))),
]
_UNIQUE_KEY_TABLES = {
    "bike_stations",
    "questions",
    "images",
    "stories",
    "people",
    "typed_rows",
    "json_drops",
}
_NON_NULL_COLUMNS = {
    "trip_id",
    "received_at",
    "id",
    "crawled_on",
    "load_no",
    "arrived_at",
    "body",
}

TABLES = _UNIQUE_KEY_TABLES | {
    "bike_trips",
    "corpus_words",
    "county_reports",
    "packages",
    "repo_events",
}


def _random_value(rng: random.Random, name: str, dtype: pa.DataType) -> object:
    if name not in _NON_NULL_COLUMNS and rng.random() < 0.12:
        return None
    if pa.types.is_struct(dtype):
        return {
            field.name: _random_value(rng, field.name, field.type) for field in dtype
        }
    if pa.types.is_list(dtype):
        return [
            _random_value(rng, name, dtype.value_type) for _ in range(rng.randrange(4))
        ]
    default_values = next(
        (values for matches_type, values in _VALUES_BY_TYPE if matches_type(dtype)),
        _TEXTS,
    )
    return rng.choice(_VALUES_BY_COLUMN.get(name, default_values))


def odd_rows(name: str, schema: pa.Schema, seed: int = 0) -> list[dict]:
    """Generate edge-case rows for the given table."""
    rng = random.Random(f"{name} {seed}")
    if name == "corpus_words":
        pairs = product(_WORDS, ["king", "King", "a king", "kings", ""])
        counts, years = [-1, 0, 1, 4, 20], [0, 1600]
        records = (
            (word, rng.choice(counts), corpus, rng.choice(years))
            for word, corpus in pairs
        )
        return [dict(zip(schema.names, row)) for row in records]
    rows = [
        {f.name: _random_value(rng, f.name, f.type) for f in schema}
        for _ in range(DEFAULT_ROW_COUNT)
    ]
    key_field = schema[0]
    for index, row in enumerate(rows):
        if name in _UNIQUE_KEY_TABLES or name == "repo_events":
            row[key_field.name] = (
                str(index) if pa.types.is_string(key_field.type) else index + 1
            )
        elif name == "packages":
            row[key_field.name] = index // 3
    return rows if name in _UNIQUE_KEY_TABLES else rows + rows[: DEFAULT_ROW_COUNT // 4]


def write_tables(
    output_dir: Path,
    reference_dir: Path,
    generate_rows: Callable[[str, pa.Schema], list[dict]],
) -> Path:
    """Write each table to ``output_dir``, using its schema from ``reference_dir``."""
    for name in TABLES:
        schema = pq.read_schema(reference_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(generate_rows(name, schema), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir
