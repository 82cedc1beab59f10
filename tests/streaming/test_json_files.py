"""Tests for parsing and ingesting valid, edge-case and malformed JSON documents."""

import os
import time

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stowage import read_table
from stowage.jobs.streams import INPUT_FILE_SCHEMA, ingest_json
from stowage.streaming.json_files import parse_documents
from tests.support import (
    assert_rows_equal,
    evaluate,
    list_data_files,
    settings,
    get_table_path,
    utc,
)

MALFORMED_RESULT = [None]

# Synthetic documents mapped to their expected records. Many are intentionally malformed.
DOCUMENTS = {
    '[\n {"col1": 1,\n  "col2": "a"},\n {"col2": "b", "col1": 2}\n]\n': [
        (1, "a"),
        (2, "b"),
    ],
    '\ufeff {"col1": -2147483648}': [(-2147483648, None)],
    '[{}, {"COL1": 1, "other": {"col1": 2}}, {"col1": null}]': [(None, None)] * 3,
    '[{"col1": "7", "col2": "a"}, {"col1": 2.0, "col2": "b"}]': [
        (None, "a"),
        (None, "b"),
    ],
    '[{"col1": 2147483648, "col2": "a"}, {"col1": true, "col2": "b"}]': [
        (None, "a"),
        (None, "b"),
    ],
    '[{"col1": [1, {"col2": "x"}], "col2": "a"}, {"col1": 2}]': [
        (None, "a"),
        (2, None),
    ],
    '{"col1": {"col2": "x"}, "col2": "a"}': [(None, "a")],
    '{"col1": "", "col2": " \\u00e9\\n\\" "}': [(None, ' é\n" ')],
    '[{"col2": { "k" : [1, null] }}, {"col2": 12}]': [
        (None, '{"k":[1,null]}'),
        (None, "12"),
    ],
    '[{"col2": 0.12345678901234567890}]': [(None, "0.12345678901234567890")],
    '[{"col2": 1e999}, {"col2": {"col2": -1.5}}]': [
        (None, "1e999"),
        (None, '{"col2":-1.5}'),
    ],
    "[]": [],
    "": [],
    " \r\n\t": [],
    '[{"col1": 1}, {"col1": 2}': MALFORMED_RESULT,
    '[{"col1": 1}, {"col1": "a"}, {"col2": "cut': MALFORMED_RESULT,
    '{"col1": 1': MALFORMED_RESULT,
    '{"col1": 1} {"col1": 2}': MALFORMED_RESULT,
    '{"col1": 1}}': MALFORMED_RESULT,
    '[{"col1": 1}], "more": 2': MALFORMED_RESULT,
    '[{"col1": 1}],"complete":true}': MALFORMED_RESULT,
    '[{"col1": 1}]]': MALFORMED_RESULT,
    '[{"col2": [1 2], "col1": 1}]': MALFORMED_RESULT,
    '[{"col1": 1},]': MALFORMED_RESULT,
    '[{"col1": 1}, 2]': MALFORMED_RESULT,
    '[{"col1": 1}, null]': MALFORMED_RESULT,
    '[[{"col1": 1}]]': MALFORMED_RESULT,
    "{'col1': 1}": MALFORMED_RESULT,
    '{"col1": NaN}': MALFORMED_RESULT,
    "null": MALFORMED_RESULT,
    "12": MALFORMED_RESULT,
    '"text"': MALFORMED_RESULT,
    '""': MALFORMED_RESULT,
}


def test_parses_valid_and_malformed_documents(spark):
    records_col = parse_documents(col("x"), StructType.fromDDL(INPUT_FILE_SCHEMA))
    actual = dict(zip(DOCUMENTS, evaluate(spark, records_col, "STRING", DOCUMENTS)))
    assert {
        text: rows for text, rows in actual.items() if rows != DOCUMENTS[text]
    } == {}


def test_ingests_new_files_incrementally_without_deduplicating_content(
    spark, table, tmp_path
):
    landing_dir = tmp_path / "landing"
    staging_dir = tmp_path / "staging"
    landing_dir.mkdir()

    def ingest_files(**files):
        for name, content in files.items():
            (landing_dir / f"{name}.json").write_text(content)
        ingest_json(spark, str(landing_dir), *table.split("."), str(staging_dir))
        return read_table(spark, table)

    assert_rows_equal(ingest_files(a='[{"col1": 1, "col2": "a"}]', b=""), [(1, "a")])
    result_df = ingest_files(again='[{"col1": 1, "col2": "a"}]', cut="[{")
    assert_rows_equal(result_df, [(1, "a"), (1, "a"), (None, None)])
    assert result_df.dtypes == [("col1", "bigint"), ("col2", "string")]
    assert [path.name for path in staging_dir.iterdir()] == ["checkpoints"]


def test_coalesces_small_files_and_isolates_malformed_ones(spark, table, tmp_path):
    landing_dir = tmp_path / "landing"
    parallelism = spark.sparkContext.defaultParallelism
    landing_dir.mkdir()
    documents = [*DOCUMENTS] * 3
    for i, document in enumerate(documents):
        (landing_dir / f"{i}.json").write_bytes(document.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        ingest_json(
            spark, str(landing_dir), *table.split("."), str(tmp_path / "staging")
        )
    expected = [
        record or (None, None)
        for document in documents
        for record in DOCUMENTS[document]
    ]
    assert_rows_equal(read_table(spark, table), expected)
    assert len(list_data_files(get_table_path(spark, table))) <= parallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_ingests_new_file_with_old_modification_time(spark, table, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i, modified_at in enumerate([utc(2020, 6, 1), utc(2019, 6, 1)]):
        path = landing_dir / f"{i}.json"
        path.write_text(f'{{"col1": {i}}}')
        os.utime(path, (modified_at.timestamp(),) * 2)
        ingest_json(
            spark, str(landing_dir), *table.split("."), str(tmp_path / "staging")
        )
    assert_rows_equal(read_table(spark, table), [(0, None), (1, None)])


def test_archives_processed_files(spark, table, tmp_path):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "archive"
    landing_dir.mkdir()
    for i in range(3):
        (landing_dir / f"{i}.json").write_text(f'{{"col1": {i}}}')
        ingest_args = str(landing_dir), *table.split("."), str(tmp_path / "stage")
        ingest_json(spark, *ingest_args, archive=str(archive_dir))
    # Spark archives a batch's files asynchronously, once the next batch starts.
    deadline = time.monotonic() + 30
    while (landing_dir / "0.json").exists() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list(archive_dir.rglob("0.json"))
    assert_rows_equal(read_table(spark, table), [(i, None) for i in range(3)])
