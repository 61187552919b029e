"""Sailor segmentation by crew and skipper activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.operators.joins import union_all
from keelbook.sources.registry import Registry
from keelbook.sources.workspace import stage

ACTIVITY_METRICS = ("n_crewed", "n_skippered", "days_skippered")


def compute_sailor_activity(registry: Registry) -> DataFrame:
    """Return each sailor's crew record count, skippered trip count and total days as skipper."""
    crewed = registry.records("crew").selectExpr("sailor AS email", "1 AS crewed")
    skippered = registry.records("trips", "skipper", "takeoff", "arrival").selectExpr(
        "skipper AS email", "greatest(datediff(arrival, takeoff), 0) AS days"
    )
    sailors = registry.rows("sailors").selectExpr("email", "true AS is_sailor")
    totals = (
        union_all([sailors, crewed, skippered])
        .groupBy("email")
        .agg(
            F.expr("count(crewed) AS n_crewed"),
            F.expr("count(days) AS n_skippered"),
            F.expr("coalesce(sum(days), 0) AS days_skippered"),
            F.expr("bool_or(is_sailor) AS is_sailor"),
        )
    )
    return totals.filter("is_sailor").drop("is_sailor")


def assign_segments(registry: Registry, n_segments: int, seed: int = 0) -> DataFrame:
    """Return each sailor's activity and k-means `segment`, numbered from least to most active.

    Features are the log-transformed, standardised activity metrics. Many sailors have identical
    features, so the model is fitted on the distinct feature vectors, weighted by sailor count.
    """
    sailors = stage(compute_sailor_activity(registry))
    stat_exprs = (
        f"array(avg(log1p({name})), stddev_pop(log1p({name})))"
        for name in ACTIVITY_METRICS
    )
    metric_stats = dict(zip(ACTIVITY_METRICS, sailors.selectExpr(*stat_exprs).first()))
    feature_exprs = [
        f"(log1p({name}) - {mean!r}D) / {stddev!r}D"
        for name, (mean, stddev) in metric_stats.items()
        if stddev
    ]
    if not feature_exprs:
        return sailors.withColumn("segment", F.lit(0))

    features = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    training = (
        sailors.groupBy(*ACTIVITY_METRICS).count().withColumn("features", features)
    )
    model = KMeans(k=n_segments, weightCol="count", seed=seed, tol=0.01).fit(
        stage(training)
    )
    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    rank = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    predictions = model.transform(sailors.withColumn("features", features))
    return predictions.select(*sailors.columns, rank.cast("int").alias("segment"))
