"""Predict a song's skip probability from artist, country, time of day and popularity."""

import math
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, cos, count, lit, log10, sin

from playtally.defaults import SKIP_MODEL_CUTOFF
from playtally.functions.columns import zero_if_null
from playtally.functions.events import event_class
from playtally.functions.text import is_non_empty
from playtally.functions.times import instant, utc_hour
from playtally.models.quality import report_quality
from playtally.sinks.event_store import read_events
from playtally.sinks.parquet import save_table
from playtally.sources import files
from playtally.sources.events import filter_timestamped_events
from playtally.sources.tables import table_path
from playtally.sources.workspace import new_scratch_path, materialize

# Feature hashing keeps the model size fixed and needs no special case for unseen categories.
HASHED_FEATURES = 2**16
# L2 penalty strength as an equivalent number of events, independent of the training set size.
REGULARIZATION_EVENTS = 3.0
# Count features are log10-scaled and centred on this value.
TYPICAL_MAGNITUDE = 5

_FEATURES = ["artist", "country", "hour_sin", "hour_cos", "audience", "plays"]


def examples(events: DataFrame) -> DataFrame:
    """Build the features and `skipped` label for timestamped player events."""
    angle = utc_hour("event_time") * (2 * math.pi / 24)
    return filter_timestamped_events(events.filter(is_non_empty("event_type"))).select(
        "event_id",
        "event_time",
        (event_class("event_type") == "skip").alias("skipped"),
        "artist",
        "country",
        sin(angle).alias("hour_sin"),
        cos(angle).alias("hour_cos"),
        _magnitude("listeners").alias("audience"),
        _magnitude("playcount").alias("plays"),
    )


def train(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the output of `examples`."""
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        regParam=REGULARIZATION_EVENTS / training.count(),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    labelled = training.withColumn("label", col("skipped").cast("double"))
    return Pipeline(stages=[hasher, regression]).fit(labelled)


def score(model: PipelineModel, dataset: DataFrame) -> DataFrame:
    """Predict `skip_probability` for each row of `dataset`, the output of `examples`."""
    probability = vector_to_array("probability")[1].alias("skip_probability")
    return model.transform(dataset).select("event_id", "skipped", probability)


def quality(predictions: DataFrame) -> dict:
    """Compute the event count, actual skip rate, mean predicted probability and ROC AUC."""
    labelled = predictions.withColumn("label", col("skipped").cast("double"))
    metrics = labelled.agg(
        count("*").alias("events"),
        avg("label").alias("skip_share"),
        avg("skip_probability").alias("mean_probability"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="skip_probability")
    return {
        **metrics.asDict(),
        "roc_auc": evaluator.evaluate(labelled) if metrics.events else None,
    }


def run_skip_model(
    spark: SparkSession, store: str, output: str, cutoff: datetime
) -> DataFrame:
    """Train on events before `cutoff`, save the model and evaluate it on the remaining events.

    If the training set is empty, no model is fitted and every probability defaults to 0.5.
    """
    dataset = materialize(examples(read_events(spark, store)), "examples")
    is_training = col("event_time") < instant(cutoff)
    training = dataset.filter(is_training)
    holdout = dataset.filter(~is_training)
    if training.isEmpty():
        predictions = holdout.select(
            "event_id", "skipped", lit(0.5).alias("skip_probability")
        )
    else:
        model = train(training)
        model.write().overwrite().save(files.join(output, "model"))
        predictions = score(model, holdout)
    predictions = save_table(predictions, files.join(output, "scores"))
    report_quality(spark, output, quality(predictions))
    return predictions


def apply_skip_model(spark: SparkSession, model: str, store: str) -> DataFrame:
    """Score the player events in `store` using a saved model, without retraining."""
    return score(PipelineModel.load(model), examples(read_events(spark, store)))


def skip_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = SKIP_MODEL_CUTOFF
) -> DataFrame:
    """Predict the skip probability of each player event at or after `cutoff`."""
    store = table_path(data_dir, "music_events")
    return run_skip_model(spark, store, new_scratch_path(spark, "skips"), cutoff)


def _magnitude(count_col: str) -> Column:
    """Return the centred log10 of a count, imputing the typical magnitude if null or non-positive."""
    return zero_if_null(log10(count_col) - TYPICAL_MAGNITUDE)
