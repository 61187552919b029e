"""Two relational operators that Spark SQL has no syntax for."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.sources.workspace import stage


def top_with_ties(df: DataFrame, metric_col: str) -> DataFrame:
    """Return all rows tied for the maximum value of `metric_col`.

    Comparing with the maximum avoids a ranking window, which would sort all rows in one task.
    `df` is read twice; Spark reuses a final aggregation's shuffle, but stage anything costlier.
    """
    return df.filter(F.col(metric_col) == df.agg(F.max(metric_col)).scalar())


def relational_divide(
    candidates: DataFrame,
    pairs: DataFrame,
    divisor: DataFrame,
    subject: str,
    item: Sequence[str],
) -> DataFrame:
    """Return the candidate subjects paired with every item of the divisor (relational division).

    Matches are counted rather than tested item by item. If the divisor is empty, every candidate
    qualifies, even one without pairs. All three inputs may contain duplicates.
    """
    # Staging gives the divisor size statistics, so a small one filters the pairs before any shuffle.
    required_items = stage(divisor.select(*item).distinct())
    num_required = required_items.agg(F.count("*")).scalar()
    matches = (
        pairs.select(subject, *item)
        .distinct()
        .join(required_items, list(item), "left_semi")
    )
    match_counts = (
        candidates.selectExpr(subject, "true AS is_candidate", "0 AS n_matched")
        .unionByName(
            matches.selectExpr(subject, "false AS is_candidate", "1 AS n_matched")
        )
        .groupBy(subject)
        .agg(
            F.bool_or("is_candidate").alias("is_candidate"),
            F.sum("n_matched").alias("n_matched"),
        )
    )
    return match_counts.filter(
        F.col("is_candidate") & (F.col("n_matched") == num_required)
    ).select(subject)
