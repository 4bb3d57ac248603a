"""Forecast next week's daily listens per artist.

Daily counts for a single artist are too noisy for a seasonal naive forecast. Instead, each artist's
exponentially smoothed weekly level is distributed across weekdays using the overall seasonality.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    floor,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
)

from playtally.defaults import FORECAST_FIRST_DAY
from playtally.functions.columns import zero_if_null
from playtally.functions.text import is_non_empty
from playtally.functions.times import utc_date
from playtally.sources.tables import read_table
from playtally.sources.workspace import materialize

MIN_TRAINING_LISTENS = 20
# Weight of each week relative to the following week.
WEEKLY_DECAY = 0.6

_WEEKDAYS = range(7)


def weekly_forecast(listens: DataFrame, first_day: date) -> DataFrame:
    """Forecast seven days per artist with enough history, alongside actual and prior-week counts."""
    day = col("day")
    weight = when(
        day < 0, (1 - WEEKLY_DECAY) * F.pow(WEEKLY_DECAY, floor((-1 - day) / 7))
    )
    smoothed = [
        zero_if_null(F.sum(when(pmod(day, lit(7)) == n, weight))) for n in _WEEKDAYS
    ]
    artist_stats = (
        listens.filter(col("listened_at").isNotNull() & is_non_empty("artist"))
        .select(
            "artist", datediff(utc_date("listened_at"), lit(first_day)).alias("day")
        )
        .groupBy("artist")
        .agg(
            count_if(day < 0).alias("training"),
            F.min(day).alias("since"),
            F.sum(weight).alias("level"),
            array(*smoothed).alias("smoothed"),
            array(*(count_if(day == n) for n in _WEEKDAYS)).alias("actual"),
            array(*(count_if(day == n - 7) for n in _WEEKDAYS)).alias("last_week"),
        )
        .filter(col("training") >= MIN_TRAINING_LISTENS)
    )
    artist_stats = materialize(artist_stats, "levels")
    daily = artist_stats.select(
        "*",
        posexplode(_compute_weekday_factors(artist_stats).scalar()).alias(
            "day", "factor"
        ),
    )
    return daily.select(
        "artist",
        date_add(lit(first_day), day).alias("forecast_day"),
        (col("level") * col("factor")).alias("forecast"),
        col("actual")[day].alias("actual_listens"),
        col("last_week")[day].alias("last_week_listens"),
    )


def artist_listens_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FIRST_DAY
) -> DataFrame:
    """Forecast a week of daily listens from `first_day` for each artist with enough history."""
    return weekly_forecast(read_table(spark, data_dir, "listens"), first_day)


def _compute_weekday_factors(artist_stats: DataFrame) -> DataFrame:
    """Compute each weekday's share of weekly listens, bias-corrected for a short history."""
    observed_weight = 1 - F.pow(WEEKLY_DECAY, -F.min("since") / 7)
    normalizer = F.sum("level") * observed_weight
    shares = (
        zero_if_null(try_divide(F.sum(col("smoothed")[n]), normalizer))
        for n in _WEEKDAYS
    )
    return artist_stats.agg(array(*shares))
