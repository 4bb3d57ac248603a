"""Predict the probability that a recently active listener is inactive for the next two weeks.

The model is trained on historical snapshots whose two-week outcomes are already known. Its main
signal is inactivity relative to the listener's usual frequency: five idle days are normal for a
weekly listener but a strong churn signal for a daily one.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    var_pop,
    when,
)

from playtally.defaults import CHURN_CUTOFF
from playtally.functions.times import (
    DAY,
    as_utc,
    instant,
    to_micros,
    micros_between,
    utc_or_now,
)
from playtally.models.quality import report_quality
from playtally.sinks.parquet import save_table
from playtally.sources import files
from playtally.sources.tables import read_source, table_path
from playtally.sources.workspace import new_scratch_path, materialize

ACTIVE_DAYS = 28
SILENT_DAYS = 14

# Training snapshot times, in days before the cutoff. All label windows end by the cutoff.
TRAINING_LAGS = (14, 18, 22, 26, 30, 34, 38)

# The L2 penalty has the weight of this many examples, regardless of the training set size.
REGULARIZATION_EXAMPLES = 2.0

_FEATURES = {
    "idle": "idle_days",
    "log_idle": "log1p(idle_days)",
    "log_days": "log(active_days)",
    "log_recent_days": "log1p(recent_days)",
    "log_listens": "log(listens)",
    "known": "known_days",
    "habit": "active_days / (known_days - idle_days + 7)",
    "missed_days": "log1p(idle_days * active_days / (known_days - idle_days + 7))",
}


def examples(listens: DataFrame, snapshot_times: Sequence[datetime]) -> DataFrame:
    """Build features and the `churned` label per snapshot (`moment`) and recently active listener."""
    earliest = min(snapshot_times) - ACTIVE_DAYS * DAY
    latest = max(snapshot_times) + SILENT_DAYS * DAY
    listens_in_range = listens.filter(
        col("listened_at").between(instant(earliest), instant(latest))
    )
    days_ago, is_past = col("ago"), col("day") > 0
    daily_activity = (
        listens_in_range.filter(col("listener_id").isNotNull())
        .withColumn("moment", explode(array(*map(instant, snapshot_times))))
        .withColumn("ago", micros_between("listened_at", "moment") / to_micros(DAY))
        .filter((days_ago <= ACTIVE_DAYS) & (days_ago > -SILENT_DAYS))
        .groupBy("listener_id", "moment", ceil(days_ago).alias("day"))
        .agg(count("*").alias("listens"), F.min(days_ago).alias("ago"))
    )
    listener_stats = daily_activity.groupBy("listener_id", "moment").agg(
        F.min(when(is_past, days_ago)).alias("idle_days"),
        F.max(when(is_past, days_ago)).alias("known_days"),
        count_if(is_past).alias("active_days"),
        count_if(is_past & (days_ago <= SILENT_DAYS)).alias("recent_days"),
        F.sum(when(is_past, col("listens"))).alias("listens"),
        bool_and(is_past).alias("churned"),
    )
    features = {name: expr(formula) for name, formula in _FEATURES.items()}
    return listener_stats.filter("active_days > 0").withColumns(features)


def train(train_set: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the output of `examples`."""
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    regression = LogisticRegression(
        regParam=REGULARIZATION_EXAMPLES / train_set.count(), tol=1e-5
    )
    labelled = train_set.withColumn("label", col("churned").cast("double"))
    return Pipeline(stages=[assembler, regression]).fit(labelled)


def score(model: PipelineModel, dataset: DataFrame) -> DataFrame:
    """Predict `churn_probability` for each row produced by `examples`."""
    probability = vector_to_array("probability")[1].alias("churn_probability")
    return model.transform(dataset).select(
        "listener_id", "idle_days", "churned", probability
    )


def quality(scored: DataFrame) -> dict:
    """Evaluate against two baselines: ranking by idle days and predicting the actual churn rate."""
    labelled = scored.withColumn("label", col("churned").cast("double"))
    metrics = labelled.agg(
        count("*").alias("listeners"),
        avg("label").alias("churned_share"),
        avg((col("churn_probability") - col("label")) ** 2).alias("squared_error"),
        var_pop("label").alias("true_share_squared_error"),
    ).first()

    def compute_auc(score_col: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
        return evaluator.evaluate(labelled) if metrics.listeners else None

    auc_metrics = {
        "roc_auc": compute_auc("churn_probability"),
        "idle_days_roc_auc": compute_auc("idle_days"),
    }
    return metrics.asDict() | auc_metrics


def run_churn_model(
    spark: SparkSession, source: str, output: str, cutoff: datetime
) -> DataFrame:
    """Train on listens before the cutoff, save the model, and evaluate it on the next two weeks.

    If there are no training examples, training is skipped and every probability is 0.5.
    """
    snapshot_times = [
        as_utc(cutoff) - timedelta(days=lag) for lag in (0, *TRAINING_LAGS)
    ]
    dataset = materialize(
        examples(read_source(spark, source, "listens"), snapshot_times), "examples"
    )
    is_training = col("moment") < instant(cutoff)
    train_set = dataset.filter(is_training)
    test_set = dataset.filter(~is_training)
    if train_set.isEmpty():
        default_probability = lit(0.5).alias("churn_probability")
        scored = test_set.select(
            "listener_id", "idle_days", "churned", default_probability
        )
    else:
        model = train(train_set)
        model.save(files.join(output, "model"))
        scored = score(model, test_set)
    scored = save_table(scored, files.join(output, "scores"))
    report_quality(spark, output, quality(scored))
    return scored


def apply_churn_model(
    spark: SparkSession, model: str, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Score listeners active at `as_of` (default: now) with a saved model."""
    dataset = examples(read_source(spark, source, "listens"), [utc_or_now(as_of)])
    return score(PipelineModel.load(model), dataset).drop("churned")


def listener_churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CHURN_CUTOFF
) -> DataFrame:
    """Return each recently active listener's two-week churn probability and actual outcome."""
    source = table_path(data_dir, "listens")
    return run_churn_model(spark, source, new_scratch_path(spark, "churn"), cutoff)
