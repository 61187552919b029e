"""ML job entry points. Each trains on the tables in `data_dir` and returns its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelbook.learning import destinations, segments, trip_days, unused_reservations
from keelbook.opening import open_registry

DEFAULT_CUTOFF = date(2025, 1, 1)


def predict_unused_reservations(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train an unused-reservation classifier and score reservations on or after `cutoff`."""
    return unused_reservations.predict_unused(open_registry(spark, data_dir), cutoff)


def predict_trip_days(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit trip duration on route and boat, and predict it for trips on or after `cutoff`."""
    return trip_days.predict_days(open_registry(spark, data_dir), cutoff)


def recommend_destinations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    n_suggestions: int = 5
) -> DataFrame:
    """Recommend new destinations to each skipper based on trips before `cutoff`."""
    return destinations.recommend(open_registry(spark, data_dir), cutoff, n_suggestions)


def segment_sailors(
    spark: SparkSession, data_dir: str, *, n_segments: int = 5
) -> DataFrame:
    """Cluster all sailors into segments by their crew and skipper activity."""
    return segments.assign_segments(open_registry(spark, data_dir), n_segments)
