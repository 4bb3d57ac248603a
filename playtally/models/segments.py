"""Segment listeners by the time of day at which they listen."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, count_if, floor, lit

from playtally.functions.times import utc_hour
from playtally.plans.flows import timed_listens
from playtally.session import run_concurrently
from playtally.sinks.parquet import save_table
from playtally.sources import files
from playtally.sources.tables import read_source, table_path
from playtally.sources.workspace import new_scratch_path, materialize

# One column per six-hour daypart, starting at midnight UTC.
DAYPART_SHARE_COLUMNS = [
    "night_share",
    "morning_share",
    "afternoon_share",
    "evening_share",
]
NUM_SEGMENTS = 4
# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)


def compute_daypart_shares(listens: DataFrame) -> DataFrame:
    """Compute the share of each listener's listens in each daypart."""
    daypart = floor(utc_hour("listened_at") / 6)
    shares = [
        (count_if(daypart == index) / count("*")).alias(name)
        for index, name in enumerate(DAYPART_SHARE_COLUMNS)
    ]
    return timed_listens(listens).groupBy("listener_id").agg(*shares)


def segment(listens: DataFrame) -> DataFrame:
    """Cluster listeners with k-means and return their daypart shares and assigned `segment`."""
    shares = materialize(compute_daypart_shares(listens), "shares")
    # K-means fails with fewer than two distinct points.
    if shares.select(*DAYPART_SHARE_COLUMNS).distinct().limit(2).count() < 2:
        return shares.withColumn("segment", lit(0))
    features = shares.withColumn(
        "features", array_to_vector(array(*DAYPART_SHARE_COLUMNS))
    )

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=NUM_SEGMENTS, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
        )
        return k_means.fit(features)

    models = run_concurrently(listens.sparkSession, fit, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def run_segmentation(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the `members` and `centres` tables under `output`, and return the members."""
    listens = read_source(spark, source, "listens")
    members = save_table(segment(listens), files.join(output, "members"))
    centres = members.groupBy("segment").agg(
        count("*").alias("listeners"),
        *(avg(name).alias(name) for name in DAYPART_SHARE_COLUMNS)
    )
    save_table(centres, files.join(output, "centres"))
    return members


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by their time-of-day listening pattern."""
    return run_segmentation(
        spark, table_path(data_dir, "listens"), new_scratch_path(spark, "segments")
    )
