"""Jobs that convert ``typed_rows``, with all data types and many invalid values, to table types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, octet_length, struct, when

from stowage.errors import RejectedRowError
from stowage.functions import decimals, linalg, times
from stowage.jobs.dataset import source, register_source_table
from stowage.operators.conform import conform, conform_types
from stowage.operators.logical_types import matches_logical_type, annotate_logical_types
from stowage.scratch import scratch_path, scratch_table
from stowage.sinks.backup import export_table, restore_table
from stowage.sinks.files import export_files
from stowage.sinks.table import create_table, write_table
from stowage.sources.external import read_files
from stowage.sources.tables import read_table

WIDE_COLUMNS = ("wide_min", "wide_max")
ROWS_PER_FILE = 5_000

_NESTED_MARKS = {
    "bounds.wide_min": "wide_decimal",
    "bounds.wide_max": "wide_decimal",
    "visits.dt": "datetime",
    "visits.tm": "time",
    "visits.geo": "geography",
}


def _round_trip_through_table(df: DataFrame, label: str) -> DataFrame:
    table = scratch_table(df.sparkSession, label)
    write_table(df, table, "overwrite")
    return read_table(df.sparkSession, table)


def copy_of_every_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one column of each supported type to a table and read it back.

    Integers are widened to bigint, null arrays become empty and null array elements are dropped.
    All other values are unchanged.
    """
    scalar_cols = [
        "row_id",
        "int_num",
        "flag",
        "str",
        "cal_day",
        "ts",
        "dt",
        "tm",
        "raw_bytes",
    ]
    other_cols = ["double_num", "nums", "geo", "int_arr", "int_struct_arr"]
    df = source(spark, data_dir, "typed_rows").select(*scalar_cols, *other_cols)
    return _round_trip_through_table(
        annotate_logical_types(df, {"geo": "geography"}), "every_type"
    )


COPY_OF_EVERY_TYPE_SQL = """
SELECT row_id, int_num::BIGINT AS int_num, flag, str, cal_day, ts, dt, tm, raw_bytes, double_num,
       nums, geo, coalesce([n FOR n IN int_arr IF n IS NOT NULL], [])::BIGINT[] AS int_arr,
       coalesce([r FOR r IN int_struct_arr IF r IS NOT NULL], [])::STRUCT(i BIGINT)[]
           AS int_struct_arr
FROM typed_rows
"""


def opaque_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip binary and geography values, and hex-encode the binary for text-only readers."""
    df = source(spark, data_dir, "typed_rows").select("row_id", "raw_bytes", "geo")
    stored_df = _round_trip_through_table(
        annotate_logical_types(df, {"geo": "geography"}), "opaque_values"
    )
    n_bytes = octet_length("raw_bytes").alias("n_bytes")
    return stored_df.select(
        "row_id", n_bytes, F.hex("raw_bytes").alias("bytes_hex"), "geo"
    )


OPAQUE_VALUES_SQL = """
SELECT row_id, octet_length(raw_bytes)::INT AS n_bytes, hex(raw_bytes) AS bytes_hex, geo
FROM typed_rows
"""


def widened_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen integers to bigint and floats to double, including inside arrays and structs."""
    numeric_cols = ["row_id", "byte_num", "short_num", "int_num", "float_num"]
    df = source(spark, data_dir, "typed_rows")
    return conform_types(
        df.select(*numeric_cols, "flag", "str", "int_arr", "int_struct_arr")
    )


WIDENED_NUMBERS_SQL = """
SELECT row_id, byte_num::BIGINT AS byte_num, short_num::BIGINT AS short_num,
       int_num::BIGINT AS int_num, float_num::DOUBLE AS float_num, flag, str,
       int_arr::BIGINT[] AS int_arr, int_struct_arr::STRUCT(i BIGINT)[] AS int_struct_arr
FROM typed_rows
"""


def friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform ``people`` to table types: null arrays become empty and null elements are dropped."""
    return conform(
        source(spark, data_dir, "people").select("person_id", "name", "friends")
    )


FRIEND_LISTS_SQL = """
SELECT person_id, name,
       coalesce([{age: f.age::BIGINT, links: coalesce([l FOR l IN f.links IF l IS NOT NULL], [])}
                 FOR f IN friends IF f IS NOT NULL], []) AS friends
FROM people
"""


def exact_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast decimals and decimal strings to the numeric type, with a validation status per string.

    Amounts must never be rounded on write, so a string that cannot be represented exactly becomes
    null and ``status`` gives the reason.
    """
    text = col("num_text")
    parsed_cols = decimals.numeric_status(text).alias("status"), decimals.to_numeric(
        text
    ).alias("num")
    return conform_types(
        source(spark, data_dir, "typed_rows").select("row_id", "amount", *parsed_cols)
    )


EXACT_NUMERICS_SQL = r"""
SELECT row_id, amount::DECIMAL(38, 9) AS amount,
       CASE WHEN num_text IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(num_text, '[+-]?\d+(\.\d+)?') THEN 'malformed'
            WHEN regexp_matches(num_text, '^[+-]?0*[1-9]\d{29}') THEN 'overflow'
            WHEN regexp_matches(num_text, '\.\d{9}0*[1-9]') THEN 'too_fine'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN num_text::DECIMAL(38, 9) END AS num
FROM typed_rows
"""


def checked_wide_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the wide decimals, store the valid ones unchanged, and read them back.

    The stored columns are annotated with their logical type, so the table rejects invalid values
    in any later load. The result has one row per input row and wide decimal column.
    """
    df = source(spark, data_dir, "typed_rows").select("row_id", *WIDE_COLUMNS)
    status_df = df.withColumns(
        {
            f"{name}_status": decimals.wide_decimal_status(col(name))
            for name in WIDE_COLUMNS
        }
    )
    valid_df = status_df.withColumns(
        {name: when(col(f"{name}_status") == "ok", col(name)) for name in WIDE_COLUMNS}
    )
    annotated_df = annotate_logical_types(
        valid_df, dict.fromkeys(WIDE_COLUMNS, "wide_decimal")
    )
    status_structs = (
        struct(
            lit(name).alias("column_name"),
            col(f"{name}_status").alias("status"),
            col(name).alias("stored_text"),
        )
        for name in WIDE_COLUMNS
    )
    return _round_trip_through_table(annotated_df, "wide_decimals").select(
        "row_id", inline(array(*status_structs))
    )


_JUDGED_WIDE_DECIMALS_SQL = rf"""
SELECT *, CASE WHEN text IS NULL THEN 'missing'
               WHEN NOT regexp_full_match(text, '[+-]?\d+(\.\d+)?') THEN 'malformed'
               WHEN (units, is_cut) > (most, false) THEN 'overflow'
               WHEN is_cut THEN 'too_fine' ELSE 'ok' END AS status
FROM (SELECT *, regexp_matches(text, '\.\d{{38}}0*[1-9]') AS is_cut,
             ('0' || regexp_extract(text, '\d+')
                  || rpad(regexp_extract(text, '\.(\d+)', 1), 38, '0'))::BIGNUM AS units,
             (CASE WHEN text[1] = '-' THEN '{2**255}' ELSE '{2**255 - 1}' END)::BIGNUM AS most
      FROM (SELECT row_id, unnest(['wide_min', 'wide_max']) AS column_name,
                   unnest([wide_min, wide_max]) AS text FROM typed_rows))
"""

CHECKED_WIDE_DECIMALS_SQL = f"""
SELECT row_id, column_name, status, CASE WHEN status = 'ok' THEN text END AS stored_text
FROM ({_JUDGED_WIDE_DECIMALS_SQL})
"""


def export_wide_decimals(spark: SparkSession, table: str, folder: str) -> None:
    """Write ``row_id``, ``wide_min`` and ``wide_max`` to a single CSV file at full precision."""
    decimal_cols = (
        decimals.to_wide_decimal(col(name)).alias(name) for name in WIDE_COLUMNS
    )
    df = read_table(spark, table, columns=["row_id", *decimal_cols])
    export_files(df, folder, "csv", single_file=True)


def exported_wide_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide decimals, read them back, and flag values at the type's min or max."""
    folder = scratch_path(spark, "wide_decimals")
    export_wide_decimals(
        spark, register_source_table(spark, data_dir, "typed_rows"), folder
    )
    schema = "row_id BIGINT, wide_min STRING, wide_max STRING"
    return read_files(spark, folder, "csv", schema, multiLine=False).withColumns(
        {
            "is_min": col("wide_min").eqNullSafe(decimals.WIDE_MIN),
            "is_max": col("wide_max").eqNullSafe(decimals.WIDE_MAX),
        }
    )


EXPORTED_WIDE_DECIMALS_SQL = f"""
WITH spelled AS (
    SELECT row_id, column_name,
           lpad(units::VARCHAR, greatest(length(units::VARCHAR), 39)::INT, '0') AS digits,
           CASE WHEN text[1] = '-' AND units::VARCHAR != '0' THEN '-' ELSE '' END AS sign,
           CASE WHEN status = 'ok' THEN sign || digits[:-39] || '.' || digits[-38:] END AS plain,
           status = 'ok' AND units = most AS is_limit
    FROM ({_JUDGED_WIDE_DECIMALS_SQL}))
SELECT row_id, low.plain AS wide_min, high.plain AS wide_max,
       low.is_limit AND low.sign = '-' AS is_min, high.is_limit AND high.sign = '' AS is_max
FROM spelled AS low JOIN spelled AS high USING (row_id)
WHERE low.column_name = 'wide_min' AND high.column_name = 'wide_max'
"""


def shortest_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timezone-naive datetime strings into epoch microseconds and their shortest ISO form.

    Equal datetimes format to the same string. Input that is not a strict ISO datetime yields nulls.
    """
    df = source(spark, data_dir, "typed_rows")
    return df.withColumn("dt", times.parse_datetime(col("dt"))).select(
        "row_id",
        times.datetime_micros(col("dt")).alias("epoch_micros"),
        times.format_datetime(col("dt")).alias("iso"),
    )


SHORTEST_DATETIMES_SQL = r"""
SELECT row_id, epoch_us(parsed) AS epoch_micros,
       regexp_replace(strftime(parsed, '%Y-%m-%dT%H:%M:%S.%f'), '((:00)?\.000)?000$', '') AS iso
FROM (SELECT row_id,
             CASE WHEN dt NOT LIKE '0000%' AND regexp_full_match(
                      dt, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?')
                  THEN try_cast(dt AS TIMESTAMP) END AS parsed
      FROM typed_rows)
"""


def times_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the time of day from ``ts``, format ``tm``, and combine ``tm`` with ``cal_day``."""
    return source(spark, data_dir, "typed_rows").select(
        "row_id",
        times.time_of_day(col("ts")).alias("ts_micros"),
        times.format_time_of_day(col("tm")).alias("tm_text"),
        times.at_time_of_day(col("cal_day"), col("tm")).alias("day_time"),
    )


TIMES_OF_DAY_SQL = """
SELECT row_id, epoch_us((ts AT TIME ZONE 'UTC')::TIME) AS ts_micros,
       strftime(make_timestamp(valid), '%H:%M:%S.%f') AS tm_text,
       (cal_day + to_microseconds(valid)) AT TIME ZONE 'UTC' AS day_time
FROM (SELECT *, CASE WHEN tm BETWEEN 0 AND 86399999999 THEN tm END AS valid FROM typed_rows)
"""


def stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid vector structs as vectors, read them back, and explode the non-zero entries.

    The column is read back as Spark ML vectors that keep their dense or sparse representation, so
    it can be passed directly to a model.
    """
    vec = col("vec")
    valid_df = source(spark, data_dir, "typed_rows").where(linalg.is_vector(vec))
    vector_col = linalg.to_vector(vec).alias(
        "vec", metadata={"comment": "the row's features"}
    )
    stored_df = _round_trip_through_table(
        valid_df.select("row_id", vector_col), "vectors"
    )
    return stored_df.select(
        "row_id",
        linalg.is_sparse(vec).alias("is_sparse"),
        linalg.vector_size(vec).alias("vector_size"),
        inline(linalg.vector_entries(vec)),
    ).select("row_id", "entry_no", "is_sparse", "vector_size", "entry_value")


STORED_VECTORS_SQL = """
SELECT * FROM (
    SELECT row_id, unnest(CASE WHEN type = 0 THEN indices ELSE range(len(values)) END)::INT
               AS entry_no,
           type = 0 AS is_sparse, (CASE WHEN type = 0 THEN size ELSE len(values) END)::INT
               AS vector_size,
           unnest(values) AS entry_value
    FROM (SELECT row_id, vec.* FROM typed_rows)
    WHERE list_count(values) = len(values) AND (type = 1 OR (
        type = 0 AND len(indices) = len(values) AND indices = list_sort(list_distinct(indices))
        AND indices[1] >= 0 AND indices[-1] < size)))
WHERE entry_value != 0
"""


def stored_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid matrix structs as matrices, read them back, and explode the non-zero cells."""
    mat = col("mat")
    valid_df = source(spark, data_dir, "typed_rows").where(linalg.is_matrix(mat))
    stored_df = _round_trip_through_table(
        valid_df.select("row_id", linalg.to_matrix(mat).alias("mat")), "matrices"
    )
    num_rows, num_cols = linalg.matrix_shape(mat)
    return stored_df.select(
        "row_id",
        linalg.is_sparse(mat).alias("is_sparse"),
        num_rows.alias("num_rows"),
        num_cols.alias("num_cols"),
        inline(linalg.matrix_cells(mat)),
    ).select(
        "row_id", "row_no", "col_no", "is_sparse", "num_rows", "num_cols", "cell_value"
    )


STORED_MATRICES_SQL = """
WITH shaped AS (
    SELECT *, CASE WHEN is_transposed THEN num_rows ELSE num_cols END AS lines,
              CASE WHEN is_transposed THEN num_cols ELSE num_rows END AS line_length
    FROM (SELECT row_id, mat.* FROM typed_rows)
    WHERE is_transposed IS NOT NULL AND num_rows >= 0 AND num_cols >= 0
      AND list_count(values) = len(values)),
cells AS (
    SELECT *, CASE WHEN type = 0 THEN len([p FOR p IN col_ptrs IF p <= i]) - 1
                   ELSE i // line_length END AS line,
              CASE WHEN type = 0 THEN row_indices[i + 1] ELSE i % line_length END AS place
    FROM (SELECT *, unnest(range(len(values))) AS i FROM shaped
          WHERE (type = 1 AND len(values) = num_rows::BIGINT * num_cols)
             OR (type = 0 AND len(row_indices) = len(values) AND len(col_ptrs) - 1 = lines
                 AND col_ptrs = list_sort(col_ptrs) AND col_ptrs[1] = 0
                 AND col_ptrs[-1] = len(values)))),
judged AS (
    SELECT *, coalesce(place < line_length
                       AND place > lag(place, 1, -1) OVER (PARTITION BY row_id, line ORDER BY i),
                       false) AS fits
    FROM cells)
SELECT row_id, (CASE WHEN is_transposed THEN line ELSE place END)::INT AS row_no,
       (CASE WHEN is_transposed THEN place ELSE line END)::INT AS col_no,
       type = 0 AS is_sparse, num_rows, num_cols, values[i + 1] AS cell_value
FROM judged QUALIFY bool_and(fits) OVER (PARTITION BY row_id) AND cell_value != 0
"""


def _nullify_invalid_values(rows: DataFrame, marks: dict[str, str]) -> DataFrame:
    valid_cols = {
        name: when(matches_logical_type(col(name), logical_type), col(name))
        for name, logical_type in marks.items()
    }
    return rows.withColumns(valid_cols)


def restored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a table with binary and wide decimal columns to multiple CSV files and restore it.

    Invalid wide decimal strings are stored as null. ``file_name`` holds each row's source file.
    """
    plain_cols = ["row_id", "flag", "str", "cal_day", "ts", "raw_bytes", "double_num"]
    df = source(spark, data_dir, "typed_rows").select(*plain_cols, *WIDE_COLUMNS)
    logical_types = dict.fromkeys(WIDE_COLUMNS, "wide_decimal")
    folder = scratch_path(spark, "backup")
    table = scratch_table(spark, "typed_rows")
    restored_table = scratch_table(spark, "restored_rows")
    write_table(
        annotate_logical_types(
            _nullify_invalid_values(df, logical_types), logical_types
        ),
        table,
    )
    export_table(spark, table, folder, ROWS_PER_FILE)
    restore_table(spark, folder, restored_table, file_column="file_name")
    return read_table(spark, restored_table)


_VALID_WIDE_DECIMALS_SQL = f"""
SELECT row_id, max(text) FILTER (column_name = 'wide_min' AND status = 'ok') AS low,
       max(text) FILTER (column_name = 'wide_max' AND status = 'ok') AS high
FROM ({_JUDGED_WIDE_DECIMALS_SQL}) GROUP BY row_id
"""

RESTORED_VALUES_SQL = f"""
SELECT row_id, flag, str, cal_day, ts, raw_bytes, double_num, low AS wide_min, high AS wide_max
FROM typed_rows JOIN ({_VALID_WIDE_DECIMALS_SQL}) USING (row_id)
"""


def _build_nested_columns(rows: DataFrame) -> DataFrame:
    bounds = struct(*WIDE_COLUMNS)
    visits = array(struct("dt", "tm", "geo"))
    nested_df = rows.select("row_id", bounds.alias("bounds"), visits.alias("visits"))
    return annotate_logical_types(nested_df, _NESTED_MARKS)


def nested_logical_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store wide decimal, datetime, time and geography values nested in a struct and an array.

    A single invalid value at any depth causes the whole load to be rejected, which is reported in
    ``first_refused``. The table is then overwritten with invalid values set to null.
    """
    df = source(spark, data_dir, "typed_rows")
    table = scratch_table(spark, "nested_types")
    create_table(spark, table, _build_nested_columns(df).schema)
    try:
        rejected = not write_table(_build_nested_columns(df), table, "append")
    except RejectedRowError:
        rejected = True
    logical_types = {
        path.rpartition(".")[2]: logical_type
        for path, logical_type in _NESTED_MARKS.items()
    }
    write_table(
        _build_nested_columns(_nullify_invalid_values(df, logical_types)),
        table,
        "overwrite",
    )
    return read_table(spark, table).withColumn("first_refused", lit(rejected))


NESTED_LOGICAL_TYPES_SQL = rf"""
SELECT row_id, struct_pack(wide_min := low, wide_max := high) AS bounds,
       [struct_pack(dt := moment, tm := clock, geo)] AS visits,
       bool_or((low, high, moment, clock) IS DISTINCT FROM (wide_min, wide_max, dt, tm)) OVER ()
           AS first_refused
FROM (SELECT *, CASE WHEN tm BETWEEN 0 AND 86399999999 THEN tm END AS clock,
             CASE WHEN dt[:4] != '0000' AND try_cast(dt[:10] AS DATE) IS NOT NULL
                   AND regexp_full_match(
                       dt, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{{1,6}})?)?')
                  THEN dt END AS moment
      FROM typed_rows JOIN ({_VALID_WIDE_DECIMALS_SQL}) USING (row_id))
"""
