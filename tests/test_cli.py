"""Tests for the CLI, run in the shared test Spark session."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

import stowage
from stowage import create_materialized_view, read_table, write_table
from stowage.catalog import get_table
from stowage.cli import DEFAULT_WORD_COUNT_OUTPUT, main
from stowage.functions.decimals import WIDE_MIN
from stowage.jobs import discover_jobs
from tests.support import assert_rows_equal, list_data_files, create_df


@pytest.fixture
def words(spark, table):
    rows = [("spark", 4), ("spark", 6), ("spark", -1), ("o'er", 2)]
    write_table(create_df(spark, "word STRING, word_count INT", *rows), table)
    return table


def read_single_file(folder):
    (path,) = list_data_files(folder)
    return path.read_text()


def test_word_count_uses_default_output_and_does_not_overwrite_it(spark, words, capsys):
    arguments = ["word-count", "--source", words]
    assert main(arguments) == 0
    write_table(read_table(spark, words), words, "append")
    assert main(arguments) == 1
    assert DEFAULT_WORD_COUNT_OUTPUT in capsys.readouterr().err
    assert_rows_equal(
        read_table(spark, DEFAULT_WORD_COUNT_OUTPUT), [("spark", 9), ("o'er", 2)]
    )


def test_extra_arguments_exit_with_usage_error():
    command = [sys.executable, "-m", "stowage", "word-count", "one", "two"]
    project_root = Path(stowage.__file__).parents[1]
    result = subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=60
    )
    assert result.returncode == 2
    assert result.stderr.startswith("usage:")


@pytest.mark.parametrize(
    ("command", "text"),
    [("word-lookup", "spark,10\n"), ("word-ranking", '"spark","10"\n')],
)
def test_word_exports_read_named_parquet_source(spark, words, folder, command, text):
    read_table(spark, words).write.parquet(f"{folder}/in")
    assert (
        main(["--parquet", "corpus_words", f"{folder}/in", command, f"{folder}/out"])
        == 0
    )
    assert read_single_file(f"{folder}/out") == text


def test_missing_table_prints_single_line_error(spark, table, folder, capsys):
    assert main(["word-lookup", folder, "--source", table]) == 1
    assert capsys.readouterr().err == f"stowage: table {table} does not exist\n"


@pytest.mark.parametrize(
    "arguments", [["SELECT nothing"], ["SELECT 1", "--since", "2020-01-01"]]
)
def test_show_prints_error_for_invalid_query_or_options(spark, capsys, arguments):
    assert main(["show", *arguments]) == 1
    assert "stowage: " in capsys.readouterr().err


def test_wide_decimals_are_exported_at_full_precision(spark, table, folder):
    schema = "row_id INT, wide_min STRING, wide_max STRING"
    write_table(create_df(spark, schema, (1, WIDE_MIN, "x")), table)
    assert main(["wide-decimals", table, folder]) == 0
    assert read_single_file(folder) == f"1,{WIDE_MIN},\n"


def test_ingest_json_uses_explicit_schema(spark, table, folder, tmp_path):
    (tmp_path / "drop.json").write_text('[{"n": 1}, {"n": 2}]')
    assert (
        main(
            [
                "ingest-json",
                str(tmp_path),
                *table.split("."),
                folder,
                "--schema",
                "n INT",
            ]
        )
        == 0
    )
    assert_rows_equal(read_table(spark, table), [(1,), (2,)])


def test_copy_query_to_table_then_run_maintenance_and_export(
    spark, table, folder, capsys
):
    query = "SELECT id, make_date(2000 + int(id) * 1000, 1, 1) AS day FROM range(3)"
    layout_args = [
        "--partition-field",
        "day",
        "--partition-unit",
        "YEAR",
        "--cluster-by",
        "id",
    ]
    extra_args = [
        "--partition-expiration-ms",
        "1000",
        "--stage-as",
        "orc",
        "--where",
        "id < 2",
    ]
    assert main(["copy", query, table, *layout_args, *extra_args]) == 0
    assert main(["copy", query, table, "--mode", "append", "--where", "id = 1"]) == 0
    assert get_table(spark, table).definition.cluster_by == ("id",)

    for command in ("expire", "compact", "describe", "show"):
        assert main([command, table]) == 0
    output = capsys.readouterr().out
    assert output.startswith("2000\n")
    assert "n_rows=2" in output
    assert_rows_equal(read_table(spark, table), [(1, date(3000, 1, 1))] * 2)

    assert (
        main(["export", table, folder, "--columns", "day", "--header", "--single-file"])
        == 0
    )
    assert read_single_file(folder) == "day\n3000-01-01\n3000-01-01\n"


def test_export_date_range_satisfies_required_partition_filter(spark, table, folder):
    query = "SELECT make_date(2020, 1, int(id)) AS day FROM range(1, 4)"
    partition_args = ["--partition-field", "day", "--require-partition-filter"]
    assert main(["copy", query, table, *partition_args]) == 0
    assert main(["export", table, folder]) == 1
    assert (
        main(
            ["export", table, folder, "--since", "2020-01-02", "--until", "2020-01-03"]
        )
        == 0
    )
    assert read_single_file(folder) == "2020-01-02\n"


def test_copy_rejects_require_partition_filter_without_partitioning(words):
    assert main(["copy", words, f"{words}_copy", "--require-partition-filter"]) == 1


def test_refresh_updates_materialized_view(spark, words):
    create_materialized_view(
        spark, f"{words}_size", f"SELECT count(*) AS n FROM {words}"
    )
    assert main(["copy", words, words, "--mode", "append"]) == 0
    assert main(["refresh", f"{words}_size"]) == 0
    assert_rows_equal(read_table(spark, f"{words}_size"), [(8,)])


def test_merge_prints_updated_and_inserted_counts(spark, table, capsys):
    write_table(spark.sql("SELECT id, 0 AS version FROM range(2)"), table)
    source_query = "SELECT id + 1 AS id, 1 AS version FROM range(3)"
    assert (
        main(["merge", source_query, table, "--keys", "id", "--version", "version"])
        == 0
    )
    output = capsys.readouterr().out.replace(" ", "")
    assert "|updated|1|" in output
    assert "|inserted|2|" in output


def test_score_stories_uses_model_from_train_classifier(spark, table, folder, capsys):
    select_clause = "SELECT id, IF(id % 2 = 0, 'good', 'dull') AS text, IF(id % 2 = 0, 11, 10) AS score"
    write_table(spark.sql(f"{select_clause} FROM range(200)"), table)
    assert main(["train-classifier", table, folder, f"{table}_tested"]) == 0
    assert capsys.readouterr().out == "1.0\n"
    assert main(["score-stories", table, folder, f"{table}_scored"]) == 0
    predictions_df = read_table(spark, f"{table}_scored", columns=["id", "prediction"])
    assert_rows_equal(predictions_df, [(i, 1 - i % 2) for i in range(200)])


def test_run_help_lists_all_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert all(
        f"{name} {job.__doc__.split()[0]}" in help_text
        for name, job in discover_jobs().items()
    )


def test_run_executes_job_by_name(spark, test_data, folder):
    assert (
        main(["run", "words.top_words", str(test_data / "sf0.001"), "--output", folder])
        == 0
    )
    assert spark.read.parquet(folder).count() == 20
