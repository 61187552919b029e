"""Prediction of reservations that will go unused."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.operators.joins import flag_matches, per_key
from keelbook.plans.lookups import crew_size
from keelbook.sources.registry import Registry
from keelbook.sources.schema import BOAT_KEY, RESERVATION_KEY
from keelbook.sources.workspace import stage

# Features are bounded so that a reversed date range or an invalid year cannot dominate the fit.
_FEATURES = (
    "cos(2 * pi() * dayofyear(start_date) / 365.25)",
    "sin(2 * pi() * dayofyear(start_date) / 365.25)",
    "double(datediff(end_date, start_date) <= 2)",
    "log1p(least(greatest(datediff(end_date, start_date), 0), 30))",
    "least(n_authorised, 8)",
    "if(year_of_registr BETWEEN 1900 AND year(start_date), year(start_date) - year_of_registr, 0)",
    "double((year_of_registr >= 1900) IS NOT TRUE)",
    "coalesce(class_lift, 0)",
)

# Target encoding smoothing: a boat class with this many reservations gets half its observed lift,
# and rarer classes are shrunk further towards the base rate.
_CLASS_PRIOR_WEIGHT = 100


def predict_unused(registry: Registry, cutoff: date) -> DataFrame:
    """Predict the probability that each reservation starting on or after `cutoff` has no trip.

    Fits a logistic regression on season, duration, crew size, boat age and boat class. If the
    training set is empty or has only one label value, every reservation gets the smoothed base rate.
    """
    reservations = stage(_build_reservation_features(registry))
    is_training = F.col("start_date") < cutoff
    history = reservations.filter(is_training)
    n_training, n_unused = history.selectExpr("count(*)", "count_if(is_unused)").first()
    base_rate = (n_unused + 1) / (n_training + 2)

    if n_unused in (0, n_training):
        scored = reservations.filter(~is_training).withColumn(
            "probability", F.lit(base_rate)
        )
    else:
        lift_expr = f"sum(int(is_unused) - {base_rate}D) / (count(*) + {_CLASS_PRIOR_WEIGHT}) AS class_lift"
        class_lifts = stage(per_key(history, ["boat_class"], F.expr(lift_expr)))
        features = array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
        dataset = reservations.join(class_lifts, "boat_class", "left").withColumn(
            "features", features
        )
        training = dataset.filter(is_training).selectExpr(
            "features", "double(is_unused) AS label"
        )
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training)
        scored = model.transform(dataset.filter(~is_training)).withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    return scored.select(*RESERVATION_KEY, "is_unused", "probability")


def _build_reservation_features(registry: Registry) -> DataFrame:
    boats = registry.records("boats", "boat_class", "year_of_registr")
    labelled = flag_matches(
        crew_size(registry), registry.rows("trips"), RESERVATION_KEY, "is_used"
    )
    return labelled.join(boats, list(BOAT_KEY), "left").selectExpr(
        "*", "NOT is_used AS is_unused"
    )
