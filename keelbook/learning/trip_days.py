"""Trip duration prediction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.functions.geo import distance_km
from keelbook.operators.joins import per_key
from keelbook.sources.registry import Registry
from keelbook.sources.schema import BOAT_KEY, DESTINATION, ORIGIN
from keelbook.sources.workspace import stage

# Weight of the fleet-wide fit, as an equivalent number of training trips in a boat class.
_FLEET_PRIOR_WEIGHT = 5

_REGRESSION_EXPRS = (
    "coalesce(regr_slope(actual_days, km), 0) AS days_per_km",
    "coalesce(regr_intercept(actual_days, km), avg(actual_days), 0) AS base_days",
)


def predict_days(registry: Registry, cutoff: date) -> DataFrame:
    """Predict the duration of trips that depart on or after `cutoff`.

    Speed varies by boat class, so a linear regression of days on distance is fitted per class in
    a single aggregation. Coefficients are shrunk towards the fleet-wide fit, more strongly for
    classes with fewer trips. Predictions are rounded to whole days, like the actual durations.
    """
    trips = stage(_build_trip_features(registry))
    is_training = F.col("takeoff") < cutoff
    training = trips.filter(is_training)
    fleet_coefs = training.selectExpr(*_REGRESSION_EXPRS).first().asDict()
    class_coefs = per_key(
        training,
        ["boat_class"],
        F.expr("count(*) AS n_trips"),
        *map(F.expr, _REGRESSION_EXPRS),
    )
    class_weight = F.expr(f"n_trips / (n_trips + {_FLEET_PRIOR_WEIGHT})")
    blended_coefs = {
        name: fleet_coef
        + F.coalesce(class_weight * (F.col(name) - fleet_coef), F.lit(0.0))
        for name, fleet_coef in fleet_coefs.items()
    }
    return (
        trips.filter(~is_training)
        .join(class_coefs, "boat_class", "left")
        .withColumns(blended_coefs)
        .selectExpr(
            "trip_id",
            "actual_days",
            "rint(greatest(base_days + days_per_km * km, 0)) AS predicted_days",
        )
    )


def _build_trip_features(registry: Registry) -> DataFrame:
    trips = registry.rows("trips").select(
        "trip_id",
        *BOAT_KEY,
        "takeoff",
        F.datediff("arrival", "takeoff").alias("actual_days"),
        distance_km(ORIGIN, DESTINATION).alias("km"),
    )
    valid_trips = trips.filter("actual_days >= 0 AND km IS NOT NULL").distinct()
    boats = registry.records("boats", "boat_class")
    return valid_trips.join(boats, list(BOAT_KEY), "left").drop(*BOAT_KEY)
