"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input data directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stowage.jobs.dataset import source
from stowage.llm.columns import WORD_PATTERN, unpack_row, pack_row
from stowage.llm.jaccard import drop_near_duplicates
from stowage.llm.line_dedup import drop_repeated_runs
from stowage.llm.mixing import mix_sources
from stowage.llm.piece_model import PieceModel
from stowage.llm.quality_rules import filter_by_policy
from stowage.llm.queries import MIXING_TEMPERATURE
from stowage.llm.sentence_pieces import encode
from stowage.llm.storage import Workspace, stored


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return filter_by_policy(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop documents left with no words as a result.

    If an ``n_chars`` column is present, it is recomputed for modified documents.
    """
    deduped_df = drop_repeated_runs(_pack_passthrough_columns(docs))
    is_changed = col("n_removed_lines") > 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(is_changed, length).otherwise(col("row.n_chars"))
    return unpack_row(
        deduped_df.where(~is_changed | col("text").rlike(WORD_PATTERN)), **updates
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source by the square root of its size."""
    mixed_df = mix_sources(
        _pack_passthrough_columns(docs, "source"), temperature=MIXING_TEMPERATURE
    )
    return unpack_row(mixed_df, text=col("text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token IDs."""
    return encode(docs, PieceModel())


def _pack_passthrough_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs and pack the rest into ``row`` so its output can't overwrite them."""
    passthrough = pack_row(docs).withField("text", lit("")).alias("row")
    return docs.select(passthrough, "doc_id", "text", *extra_cols)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = source(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
