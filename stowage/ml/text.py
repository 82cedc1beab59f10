"""Hashed term-frequency features and a text classifier trained on them.

Preprocessing is part of the model pipeline, so a saved model can score raw text directly.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowage.errors import NoTrainingRowsError
from stowage.functions.linalg import stored_values
from stowage.sqltext import column, quote

TERMS = "terms"
TERM_BUCKETS = 262_144


def _build_preprocessing_stages(text_col: str) -> list[Transformer]:
    words_expr = (
        rf"array_remove(split(lower(coalesce({quote(text_col)}, '')), r'\s'), '')"
    )
    return [
        SQLTransformer(statement=f"SELECT *, {words_expr} AS _words FROM __THIS__"),
        HashingTF(inputCol="_words", outputCol=TERMS, numFeatures=TERM_BUCKETS),
    ]


def vectorize_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` with ``terms``, sparse counts of its lowercased, whitespace-split words.

    Feature hashing means there is no vocabulary to build, shuffle or broadcast.
    """
    return (
        PipelineModel(_build_preprocessing_stages(text_col))
        .transform(df)
        .drop("_words", text_col)
    )


def fit_classifier(
    vectors_df: DataFrame,
    text_col: str = "text",
    label: str = "label",
    *,
    penalty: float = 0.001,
    max_iterations: int = 10,
) -> PipelineModel:
    """Fit a binary logistic regression with an L2 ``penalty`` on :func:`vectorize_text` output.

    Labels must be 0 or 1. Fitting scans the input twice before iterating, so it is worth persisting
    the vectors. Counts are not standardized, as that would leave rare words almost unregularized
    and the model would overfit the training texts.

    :param text_col: the column from which the fitted model reads the text to score.
    """
    spark = vectors_df.sparkSession
    if vectors_df.isEmpty():
        raise NoTrainingRowsError("there is nothing to learn from")
    estimator = LogisticRegression(
        featuresCol=TERMS,
        labelCol=label,
        rawPredictionCol="",
        probabilityCol="_probabilities",
        predictionCol="",
        family="binomial",
        regParam=penalty,
        maxIter=max_iterations,
        standardization=False,
        # Each task's gradient has one entry per bucket, so limit the tree aggregation fan-in.
        aggregationDepth=4,
    )
    return PipelineModel(
        [
            *_build_preprocessing_stages(text_col),
            _strip_training_summary(spark, estimator.fit(vectors_df)),
        ]
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Remove the training summary. It references the session, which cannot be serialized for a
    scoring task once an ``Observation`` has been used in it."""
    model._call_java("setSummary", spark._jvm.scala.Option.empty())
    return model


def score_vectors(model: PipelineModel, vectors_df: DataFrame) -> DataFrame:
    """Replace ``terms`` with the ``probability`` of label 1 and a ``prediction`` (1 if above 0.5)."""
    passthrough_cols = (column(name) for name in vectors_df.columns if name != TERMS)
    probability = stored_values(col("_probabilities"))[1].alias("probability")
    scored_df = (
        model.stages[-1].transform(vectors_df).select(*passthrough_cols, probability)
    )
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def score_texts(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` to raw texts, using the model's own preprocessing."""
    return score_vectors(
        model, PipelineModel(model.stages[:-1]).transform(df).drop("_words")
    )


def area_under_roc(scored_df: DataFrame, label: str = "label") -> float:
    """Return the exact area under the ROC curve: 0.5 for a random ranking, 1 for a perfect one."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=label, numBins=0
    )
    return evaluator.evaluate(scored_df)
