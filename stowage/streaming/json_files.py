"""Stream records from multi-line JSON files in a landing directory."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    inline,
    isnotnull,
    json_array_length,
    lit,
    ltrim,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from stowage.sqltext import quote

MAX_FILE_AGE_DAYS = 36_500

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WHITESPACE = " \t\r\n"
_BYTE_ORDER_MARK = "\ufeff"

# Numbers with a fraction or exponent are temporarily quoted and tagged with a Unicode noncharacter.
_FRACTIONAL_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?"
_QUOTED_NUMBER_MARKER = "\ufdd0"


def parse_documents(text: Column, schema: StructType) -> Column:
    """Parse a JSON document, either a single object or an array of objects, into a record array.

    Fields that are missing or do not match their declared type become null without affecting the
    rest of the record. A blank document yields no records. Any other document, such as a truncated
    one, yields exactly one null record, so it is visible in the table instead of silently dropped.

    Spark's parser stops after the first value and treats a syntax error inside a field as a bad
    field. To detect both cases, the document must also be valid as the only element of an array,
    and is parsed inside an envelope whose last field is reached only if there is no trailing content.
    """
    body = ltrim(text, lit(_JSON_WHITESPACE + _BYTE_ORDER_MARK))
    is_single_value = json_array_length(concat(lit("["), body, lit("]"))) == 1
    envelope_key = when(body.startswith("{"), "one").otherwise("many")
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    quoted_body = _quote_fractions(body, string_fields) if string_fields else body
    envelope = from_json(
        concat(
            lit('{"'), envelope_key, lit('":'), quoted_body, lit(',"complete":true}')
        ),
        StructType()
        .add("one", schema)
        .add("many", ArrayType(schema))
        .add("complete", "boolean"),
        _STRICT_JSON_OPTIONS,
    )

    def extract_records(parsed: Column) -> Column:
        records = coalesce(parsed["many"], array(parsed["one"]))
        is_valid = parsed["complete"] & forall(records, isnotnull) & is_single_value
        unquoted_records = transform(
            records, lambda record: _unquote_fractions(record, string_fields)
        )
        return when(is_valid, unquoted_records).otherwise(array(lit(None)))

    # Passing the envelope through a lambda binds it to a variable, so it is parsed only once.
    return when(body == "", array()).otherwise(
        transform(array(envelope), extract_records)[0]
    )


def _quote_fractions(body: Column, field_names: list[str]) -> Column:
    """Quote fractional numbers in string fields, which Spark would parse as lossy doubles."""
    key_pattern = "|".join(
        re.escape(json.dumps(name, ensure_ascii=False)) for name in field_names
    )
    field_pattern = (
        rf"([{{,]\s*(?:{key_pattern})\s*:\s*)({_FRACTIONAL_NUMBER_PATTERN})(?=\s*[,}}])"
    )
    return regexp_replace(body, field_pattern, f'$1"{_QUOTED_NUMBER_MARKER}$2"')


def _unquote_fractions(record: Column, field_names: list[str]) -> Column:
    quoted_pattern = rf'"{_QUOTED_NUMBER_MARKER}({_FRACTIONAL_NUMBER_PATTERN})"|\A{_QUOTED_NUMBER_MARKER}({_FRACTIONAL_NUMBER_PATTERN})\z'
    unquoted = record
    for name in field_names:
        unquoted = unquoted.withField(
            quote(name), regexp_replace(record[name], quoted_pattern, "$1$2")
        )
    return unquoted


def read_json_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    max_file_age_days: int = MAX_FILE_AGE_DAYS,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream records from the JSON files in a directory, parsed with :func:`parse_documents`.

    Files whose names start with a dot or an underscore are treated as in progress and skipped.

    :param max_file_age_days: how long the stream tracks processed files. Files modified more than
        this many days before the newest file are ignored. Spark's default of one week would skip
        older files moved in from elsewhere, but tracking files for longer uses more memory.
    :param archive_dir: a directory outside ``source_dir`` to which Spark moves the files of
        completed batches, keeping the landing directory small and fast to list.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    reader = spark.readStream.option("maxFileAge", f"{max_file_age_days}d")
    if archive_dir is not None:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive_dir)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw_df = reader.text(source_dir, wholetext=True)
    return raw_df.select(inline(parse_documents(col("value"), schema)))
