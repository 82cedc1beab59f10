"""Labelling and search jobs over ``images``, a catalogue of image URLs and their licences."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from stowage.functions.text import format_quoted_list
from stowage.jobs.dataset import source
from stowage.operators.labelling import Labeller, label_rows
from stowage.scratch import scratch_table
from stowage.sinks.table import write_table
from stowage.sources.tables import read_table

OPEN_LICENSE = "https://licenses.example/by/2.0/"
SUBJECTS = ("Bird", "Tree", "Sky", "Water", "Building", "Person", "Vehicle", "Food")


def make_hash_labeller(labels: Sequence[str] = SUBJECTS) -> Labeller:
    """Build a stub vision model. Each label's percent score is a byte of the URL's MD5, mod 101."""

    def score(url: str) -> list[tuple[str, float]]:
        digest = hashlib.md5(url.encode(), usedforsecurity=False).digest()
        return [(label, byte % 101 / 100) for label, byte in zip(labels, digest)]

    return score


def _filter_open_license(images: DataFrame) -> DataFrame:
    return images.where(col("license") == OPEN_LICENSE)


def store_labels(images: DataFrame, labeller: Labeller, table: str) -> None:
    """Label openly licensed images and write them to a table, so searches need not relabel them."""
    licensed_images = _filter_open_license(images).select(
        "image_id", "original_url", "title"
    )
    write_table(
        label_rows(licensed_images, "original_url", labeller), table, "overwrite"
    )


def bird_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the openly licensed images and flag those that contain a bird.

    Labelling is expensive, so the labels are materialized once and the search reads them from the
    table.
    """
    table = scratch_table(spark, "labelled_images")
    store_labels(source(spark, data_dir, "images"), make_hash_labeller(), table)
    return read_table(spark, table).withColumns(
        {
            "labels": format_quoted_list(col("labels")),
            "has_bird": array_contains("labels", "Bird"),
        }
    )


BIRD_SEARCH_SQL = f"""
SELECT image_id, original_url, title,
       '[''' || coalesce(nullif(array_to_string(kept, ''', '''), ''), 'No labels detected') || ''']'
           AS labels,
       list_contains(kept, 'Bird') AS has_bird
FROM (SELECT *, list_filter({list(SUBJECTS)}, lambda subject, i:
                 ('0x' || substr(md5(original_url), 2 * i - 1, 2))::INT % 101 > 90) AS kept
      FROM images WHERE license = '{OPEN_LICENSE}')
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return any ten openly licensed images. Spark scans splits only until it reaches the limit."""
    licensed_images = _filter_open_license(source(spark, data_dir, "images"))
    return licensed_images.select("image_id", "original_url", "title", "license").limit(
        10
    )
