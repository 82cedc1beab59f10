"""Profiling and pivot jobs over ``county_reports``, the case counts reported by each county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stowage.jobs.dataset import source
from stowage.operators.aggregates import group_ratio
from stowage.operators.profile import describe_numbers
from stowage.operators.transpose import transpose_sums, unpivot_transposed
from stowage.operators.wide import get_pivot_keys
from stowage.scratch import scratch_table
from stowage.sinks.dummies import write_dummies
from stowage.sinks.table import write_table
from stowage.sources.tables import read_table

MEASURES = ("confirmed_cases", "deaths")


def report_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and approximate quartiles for cases and deaths.

    Profiling a new table reveals negative corrections and outliers before they distort downstream
    reports.
    """
    return describe_numbers(source(spark, data_dir, "county_reports"), MEASURES)


def death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths per confirmed case by state, or null for a state with no cases.

    This is a ratio of sums, not a mean of ratios, so each report is weighted by its case count.
    """
    reports = source(spark, data_dir, "county_reports").dropna(subset="state_name")
    return group_ratio(
        reports, ["state_name"], "deaths", "confirmed_cases", "death_rate"
    )


DEATH_RATES_SQL = """
SELECT state_name, sum(deaths)::BIGINT AS deaths, sum(confirmed_cases)::BIGINT AS confirmed_cases,
       sum(deaths) / nullif(sum(confirmed_cases), 0) AS death_rate
FROM county_reports WHERE state_name IS NOT NULL GROUP BY state_name
"""


def transposed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with one row per measure and one column per county, and return it unpivoted.

    Statistics and plotting tools expect one column per series. Since the columns depend on the
    data, the job returns the table in long format with a fixed schema.
    """
    keys = ["state_name", "county"]
    reports = source(spark, data_dir, "county_reports")
    table = scratch_table(spark, "county_totals")
    write_table(transpose_sums(reports, keys, MEASURES), table)
    return unpivot_transposed(read_table(spark, table), keys)


TRANSPOSED_TOTALS_SQL = """
WITH totals AS (
    SELECT (row_number() OVER (ORDER BY state_name, county))::INT AS column_no, state_name, county,
           sum(confirmed_cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
    FROM county_reports WHERE state_name IS NOT NULL AND county IS NOT NULL
    GROUP BY state_name, county)
SELECT 'confirmed_cases' AS measure, column_no, state_name, county, cases AS total FROM totals
UNION ALL
SELECT 'deaths', column_no, state_name, county, deaths FROM totals
"""


def encoded_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports with one-hot encoded categories and return each row's category indices.

    Models need numeric features. Since the indicator columns depend on the data, the job returns
    the index of the active indicator for each categorical column, plus the number of indicators.
    """
    index_aliases = {
        "county": "county_no",
        "state_name": "state_no",
        "county_code": "code_no",
    }
    wide_table = scratch_table(spark, "encoded_reports")
    index_table = scratch_table(spark, "report_numbers")
    write_dummies(
        source(spark, data_dir, "county_reports"),
        wide_table,
        index_table,
        list(index_aliases),
    )
    return read_table(spark, index_table).select(
        "report_date",
        *MEASURES,
        *(col(name).cast("int").alias(alias) for name, alias in index_aliases.items()),
        lit(len(get_pivot_keys(spark.table(wide_table)))).alias("width"),
    )


ENCODED_REPORTS_SQL = """
WITH indicators AS (
    SELECT *, (row_number() OVER (ORDER BY source, category))::INT AS number
    FROM (SELECT 1 AS source, county AS category FROM county_reports
          UNION SELECT 2, state_name FROM county_reports
          UNION SELECT 3, county_code FROM county_reports)
    WHERE category IS NOT NULL)
SELECT report_date, confirmed_cases, deaths, a.number AS county_no, b.number AS state_no,
       c.number AS code_no, (SELECT count(*) FROM indicators)::INT AS width
FROM county_reports
LEFT JOIN indicators a ON a.source = 1 AND a.category = county
LEFT JOIN indicators b ON b.source = 2 AND b.category = state_name
LEFT JOIN indicators c ON c.source = 3 AND c.category = county_code
"""
