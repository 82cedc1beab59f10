"""Text classification jobs that predict whether news board ``stories`` will be popular."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_size,
    col,
    count,
    lit,
    try_divide,
    when,
)

from stowage.functions import linalg
from stowage.functions.predicates import compare
from stowage.jobs.dataset import source, split
from stowage.ml.holdout import assign_buckets, split_holdout, with_bucket_sizes
from stowage.ml.text import (
    TERMS,
    area_under_roc,
    fit_classifier,
    score_texts,
    score_vectors,
    vectorize_text,
)
from stowage.operators.profile import describe
from stowage.scratch import kept, scratch_path, scratch_table
from stowage.sinks.table import write_table
from stowage.sources.tables import read_table
from stowage.sources.views import create_view

POPULARITY_THRESHOLD = 10
NEW_STORIES_CUTOFF = datetime(2020, 1, 1)


def with_label(stories: DataFrame) -> DataFrame:
    """Add a ``label`` column: 1 for popular stories, otherwise 0 (including null scores)."""
    return stories.withColumn(
        "label", when(col("score") > POPULARITY_THRESHOLD, 1).otherwise(0)
    )


def bucket_stories(stories: DataFrame) -> DataFrame:
    """Return each story's ``id``, ``text`` and ``label`` with its ``bucket`` and holdout flag."""
    return assign_buckets(with_label(stories).select("id", "text", "label"), "id")


def publish_split(stories: DataFrame, table: str) -> None:
    """Write the bucketed stories and create the ``<table>_training`` and ``<table>_test`` views.

    Both views share one table, so the text is read and written only once.
    """
    write_table(bucket_stories(stories), table)
    views = {
        "training": f"SELECT id, text, label FROM {table} WHERE NOT held_out",
        "test": f"SELECT id, text FROM {table} WHERE held_out",
    }
    for suffix, sql in views.items():
        create_view(stories.sparkSession, f"{table}_{suffix}", sql)


def train_and_save(stories: DataFrame, model_dir: str) -> None:
    """Fit a model on all stories and save it together with its text preprocessing stages."""
    with kept(vectorize_text(with_label(stories).select("text", "label"))) as vectors:
        fit_classifier(vectors).save(model_dir)


def train_and_test(
    stories: DataFrame, model_dir: str, table: str, positives_view: str
) -> None:
    """Fit and save a model on 90% of the stories, then write predictions for all of them.

    :param positives_view: name of the view to create for held-out stories predicted to be popular.
    """
    with kept(vectorize_text(bucket_stories(stories).drop("bucket"))) as vectors:
        training_df, _ = split_holdout(vectors)
        model = fit_classifier(training_df)
        model.save(model_dir)
        write_table(score_vectors(model, vectors), table)
    positives_sql = (
        f"SELECT id, probability FROM {table} WHERE held_out AND prediction = 1"
    )
    create_view(stories.sparkSession, positives_view, positives_sql)


def score_with_model(stories: DataFrame, model_dir: str) -> DataFrame:
    """Score stories using only the pipeline model saved by :func:`train_and_save`."""
    return score_texts(
        PipelineModel.load(model_dir), stories.select("id", "text")
    ).drop("text")


def story_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, min and max for author, text and score, plus the score's mean and stddev.

    Use this to check for missing text and scores before training a model.
    """
    return describe(source(spark, data_dir, "stories"), ["author", "text", "score"])


STORY_PROFILE_SQL = """
SELECT 'score' AS column_name, count(score) AS n, avg(score) AS mean, stddev_samp(score) AS stddev,
       min(score)::VARCHAR AS min_value, max(score)::VARCHAR AS max_value FROM stories
UNION ALL SELECT 'author', count(author), NULL, NULL, min(author), max(author) FROM stories
UNION ALL SELECT 'text', count(text), NULL, NULL, min(text), max(text) FROM stories
"""


def training_and_test_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish labeled training and unlabeled test sets, and return each story's split assignment.

    Buckets depend only on the story id, so a story never moves between the sets. Use
    ``bucket_rows`` to check that the buckets are balanced.
    """
    table = scratch_table(spark, "split_stories")
    publish_split(source(spark, data_dir, "stories"), table)
    bucketed_df = with_bucket_sizes(read_table(spark, table))
    int_columns = (col(name).cast("int") for name in ("label", "bucket"))
    return bucketed_df.select("id", *int_columns, "held_out", "bucket_rows")


def classified_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test the classifier, and return each story's label and prediction."""
    table = scratch_table(spark, "classified_stories")
    view = scratch_table(spark, "test_hits")
    stories = source(spark, data_dir, "stories")
    schema = (
        "id BIGINT, label INT, held_out BOOLEAN, probability DOUBLE, prediction INT"
    )
    if stories.isEmpty():
        return spark.createDataFrame([], schema)
    train_and_test(stories, scratch_path(spark, "story_model"), table, view)
    return read_table(spark, table, schema=schema)


def compute_quality_metrics(predictions: DataFrame) -> DataFrame:
    """Compute metrics for the training and holdout sets; a gap between them indicates overfitting.

    A metric is null when it is undefined for a set, such as recall when there are no popular
    stories.
    """
    true_positives = F.sum(col("label") * col("prediction"))
    metrics = predictions.groupBy("held_out").agg(
        count("*").alias("n_stories"),
        F.sum("label").alias("n_popular"),
        try_divide(true_positives, F.sum("prediction")).alias("precision"),
        try_divide(true_positives, F.sum("label")).alias("recall"),
    )
    test_auc, train_auc = (
        area_under_roc(predictions.where(cond)) for cond in ("held_out", "NOT held_out")
    )
    auc = when(col("held_out"), test_auc).otherwise(train_auc)
    has_both_labels = col("n_popular").between(1, col("n_stories") - 1)
    return metrics.withColumn("area_under_roc", when(has_both_labels, auc))


def classifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and report its precision, recall and area under the ROC curve."""
    return compute_quality_metrics(classified_stories(spark, data_dir))


def new_story_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on stories through 2019, then load it to score those from 2020 on.

    Training and scoring share only the model directory, as two separately scheduled jobs would.
    """
    stories = source(spark, data_dir, "stories")
    new_stories, historical_stories = split(
        stories, compare("posted_at", ">=", NEW_STORIES_CUTOFF)
    )
    if new_stories.isEmpty():
        return spark.createDataFrame(
            [], "id BIGINT, probability DOUBLE, prediction INT"
        )
    model_dir = scratch_path(spark, "story_model")
    train_and_save(historical_stories, model_dir)
    return score_with_model(new_stories, model_dir)


def stored_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each story's hashed term counts as a sparse vector, then summarize the stored vectors.

    Later training runs can reuse these vectors instead of tokenizing the text again.
    ``total`` is a story's token count and ``nonzero`` is the number of nonzero vector entries.
    """
    table = scratch_table(spark, "story_terms")
    write_table(
        vectorize_text(source(spark, data_dir, "stories")).select("id", TERMS), table
    )
    terms = col(TERMS)
    counts = linalg.stored_values(terms)
    return read_table(spark, table).select(
        "id",
        linalg.vector_size(terms).alias("vector_size"),
        aggregate(counts, lit(0.0), lambda acc, x: acc + x).cast("long").alias("total"),
        array_size(array_remove(counts, 0.0)).alias("nonzero"),
    )
