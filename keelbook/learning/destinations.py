"""Destination recommendations for skippers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelbook.operators.joins import per_key
from keelbook.operators.ordering import with_group_row_number
from keelbook.sources.registry import Registry
from keelbook.sources.schema import DESTINATION, POINT
from keelbook.sources.workspace import stage

# Each port belongs to three areas: a grid cell (a few days' sail wide), its country and the world.
_AREAS_EXPR = """explode(array(
    concat_ws(' ', 'square', floor(latitude / 4), floor(longitude / 4)),
    concat_ws(' ', 'country', country_name),
    'world'
)) AS area"""


def recommend(registry: Registry, cutoff: date, n_suggestions: int) -> DataFrame:
    """Return the top unvisited locations for each skipper with a visit before `cutoff`.

    Assumes that skippers return to familiar areas and prefer the popular ports there. A port's
    score in an area is its share of the area's visitors times the number of ports the skipper has
    visited in that area; the final score is the maximum over its areas. If a skipper has visited
    `k` ports in an area, the best unvisited ones are among its `k + n_suggestions` most popular,
    so only those are scored. This matches scoring every port, at a cost linear in the visits.
    """
    ports = registry.records("locations", "country_name").selectExpr(
        *POINT, _AREAS_EXPR
    )
    past_trips = (
        registry.rows("trips")
        .filter(F.col("takeoff") < cutoff)
        .filter("skipper IS NOT NULL")
    )
    visits = stage(
        past_trips.select("skipper", *DESTINATION).toDF("skipper", *POINT).distinct()
    )

    # Join on rank buckets that double in size, so skippers with many visits explode to few rows.
    skipper_tiers = (
        visits.join(ports, list(POINT))
        .groupBy("skipper", "area")
        .agg(
            F.count("*").alias("n_known"),
            (F.count("*") + n_suggestions).alias("last_place"),
        )
        .withColumn("tier", F.expr("explode(sequence(1, length(bin(last_place))))"))
    )
    candidates = _compute_port_popularity(ports, visits).withColumn(
        "tier", F.expr("length(bin(place))")
    )
    scores = (
        skipper_tiers.join(candidates, ["area", "tier"])
        .filter("place <= last_place")
        .groupBy("skipper", *POINT)
        .agg(F.expr("max(n_known * share) AS score"))
        .join(visits, ["skipper", *POINT], "left_anti")
    )
    # Spark applies the per-skipper top-N limit within each task, before the shuffle.
    rank_window = Window.partitionBy("skipper").orderBy(F.desc("score"), *POINT)
    return scores.select(
        "skipper", F.row_number().over(rank_window).alias("suggestion_no"), *POINT
    ).filter(F.col("suggestion_no") <= n_suggestions)


def _compute_port_popularity(ports: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each port's rank (`place`) and add-one smoothed visitor `share` per area."""
    visitor_counts = per_key(visits, POINT, F.count("*").alias("n_visitors"))
    weighted = ports.join(visitor_counts, list(POINT), "left").selectExpr(
        "area", *POINT, "coalesce(n_visitors, 0) + 1 AS weight"
    )
    area_totals = per_key(weighted, ["area"], F.sum("weight").alias("area_weight"))
    order = [F.desc("weight"), *POINT]
    ranked = with_group_row_number(weighted, ["area"], order, "place", sized_by=ports)
    return ranked.join(area_totals, "area").withColumn(
        "share", F.expr("weight / area_weight")
    )
