"""Reader and writer options for lossless round trips through text formats.

By default, Spark trims CSV values, does not distinguish null from an empty string and truncates
timestamps to milliseconds. With these options CSV follows RFC 4180, with null written as an empty
field and an empty string as ``""``.

Two limitations of Spark's CSV reader remain. It skips blank lines, which loses whitespace-only
values in single-column files, and it strips a byte order mark at the start of a file. Use
``quoteAll`` if the data may contain either.
"""

from __future__ import annotations

FILE_FORMATS = ("csv", "json", "orc", "parquet", "avro")

_TIME_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The reader converts any field equal to nullValue to null, so the default would also null out
# quoted empty strings. Unicode noncharacters keep this sentinel from colliding with real data.
_NULL_MARKER = "\uffffnull\uffff"

_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS | _TIME_FORMAT_OPTIONS,
    "json": _TIME_FORMAT_OPTIONS,
}
_READ_OPTIONS = {
    "csv": _CSV_OPTIONS
    | {"nullValue": _NULL_MARKER, "multiLine": "true", "lineSep": "\n"},
    "json": {},
}


def _validate_format(file_format: str) -> None:
    if file_format not in FILE_FORMATS:
        raise ValueError(f"unknown format {file_format!r}; use one of {FILE_FORMATS}")


def write_options(file_format: str) -> dict[str, str]:
    """Return the writer options for a file format."""
    _validate_format(file_format)
    return dict(_WRITE_OPTIONS.get(file_format, {}))


def read_options(file_format: str) -> dict[str, str]:
    """Return the reader options for a file format. Malformed records fail instead of becoming null."""
    _validate_format(file_format)
    if file_format not in _READ_OPTIONS:
        return {}
    return _READ_OPTIONS[file_format] | {"mode": "FAILFAST", "timeZone": "UTC"}
