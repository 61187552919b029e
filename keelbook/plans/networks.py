"""Graph queries over sailors linked by shared crews and ports linked by trips or proximity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.functions.geo import NAUTICAL_MILE_METRES, point_id
from keelbook.operators.graph import hop_counts, page_rank, with_component
from keelbook.operators.joins import matching, per_key
from keelbook.operators.proximity import proximity_groups
from keelbook.plans.sailing_records import DEFAULT_COUNTRY
from keelbook.sources.registry import Registry
from keelbook.sources.schema import DESTINATION, ORIGIN, POINT, RESERVATION_KEY
from keelbook.sources.workspace import stage


def crew_communities(registry: Registry) -> DataFrame:
    """Assign each crew member to a connected component, labelled with its minimum email.

    Each member is linked only to the crew's minimum email. This star topology gives the same
    components as an edge between every pair of members.
    """
    crew = registry.rows("crew")
    hubs = per_key(crew, RESERVATION_KEY, F.min("sailor").alias("dst"))
    edges = crew.join(hubs, list(RESERVATION_KEY)).selectExpr("sailor AS src", "dst")
    members = with_component(crew.select("sailor").distinct(), "sailor", edges)
    return _label_components(members, "sailor").selectExpr(
        "sailor", "lowest AS community", "size AS community_size"
    )


def location_merge_groups(
    registry: Registry, metres: float = NAUTICAL_MILE_METRES
) -> DataFrame:
    """Cluster nearby locations transitively, labelling each cluster with its minimum point."""
    members = proximity_groups(registry.records("locations"), metres)
    return _label_components(members, "struct(latitude, longitude)").selectExpr(
        *POINT,
        "lowest.latitude AS group_latitude",
        "lowest.longitude AS group_longitude",
        "size AS group_size",
    )


def location_rank(registry: Registry, damping: float = 0.85) -> DataFrame:
    """Compute each location's PageRank in the trip graph, with edges weighted by trip count."""
    ports = _ports(registry)
    edges = (
        _legs(registry)
        .distinct()
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    scores = page_rank(ports, _filter_legs_by_ports(edges, ports), damping)
    return ports.join(scores, "node").select(*POINT, "score")


def fewest_legs_from_country(
    registry: Registry, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the minimum leg count from a country's ports to each location; null if unreachable."""
    ports = _ports(registry)
    edges = _filter_legs_by_ports(
        _legs(registry).select("src", "dst").distinct(), ports
    )
    distances = hop_counts(ports, edges, ports.filter(F.col("country_name") == country))
    return ports.join(distances, "node", "left").selectExpr(*POINT, "hops AS n_legs")


def _label_components(members: DataFrame, label_expr: str) -> DataFrame:
    """Add each component's minimum `label_expr` as `lowest` and its row count as `size`."""
    members = stage(members)
    aggregates = (F.expr(f"min({label_expr}) AS lowest"), F.expr("count(*) AS size"))
    return members.join(per_key(members, ["component"], *aggregates), "component")


def _ports(registry: Registry) -> DataFrame:
    return registry.records("locations", "country_name").withColumn(
        "node", point_id(POINT)
    )


def _legs(registry: Registry) -> DataFrame:
    """Return trip rows as edges between numeric point ids, excluding self-loops."""
    endpoints = (point_id(ORIGIN).alias("src"), point_id(DESTINATION).alias("dst"))
    return registry.rows("trips").select("trip_id", *endpoints).filter("src != dst")


def _filter_legs_by_ports(legs: DataFrame, ports: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        legs = matching(legs, ports.selectExpr(f"node AS {endpoint}"), [endpoint])
    return legs
