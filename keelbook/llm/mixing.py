"""Mix sources to target weights by upsampling and downsampling their documents.

Call `compute_source_sizes`, add a `weight` per source, then call `compute_repetition_rates` and
`resample_documents`. Only built-in Spark functions are used. Sources stay in a DataFrame, so their
number is unbounded. Spark broadcasts that DataFrame only if it is small, and otherwise splits the
skewed join partitions of hot sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelbook.llm.steps import settle
from keelbook.operators.ordering import with_row_number

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace in the full text, or return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")


def compute_source_sizes(docs_df: DataFrame, size: Column | str) -> DataFrame:
    """Sum document sizes per `source` as `source_size`. Null sources form their own group."""
    total_size = F.coalesce(F.sum(size), F.lit(0))
    return settle(docs_df.groupBy("source").agg(total_size.alias("source_size")))


def with_cycling_weights(sources_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a `weight` column, assigned round-robin to sources in code point order, nulls last."""
    ranked_df = with_row_number(sources_df, [F.asc_nulls_last("source")], "weight")
    weight_index = ((F.col("weight") - 1) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    )


def compute_repetition_rates(
    sources_df: DataFrame, *, budget_share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Return `source`, `source_size`, `target` and `rate`, given one row per weighted source.

    The budget is `budget_share` times the total size and is allocated in proportion to `weight`.
    Each target is capped at `max_repeats` times the source size, and the excess is redistributed
    while any source is below its cap. Sources with size 0, or with a null or non-positive weight,
    get rate 0.
    """
    sources_df = sources_df.select(
        "source",
        "source_size",
        F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("cap"),
    )
    target = F.least(
        "cap", F.col("weight") * _compute_budget_per_weight(sources_df, budget_share)
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    rate = F.least(rate, F.lit(float(max_repeats)))
    return settle(
        sources_df.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        )
    )


def resample_documents(
    docs_df: DataFrame,
    rates_df: DataFrame,
    *,
    identity: Column | None = None,
    seed: int = 0
) -> DataFrame:
    """Emit each row `floor(rate)` times, plus once more with probability `rate - floor(rate)`.

    Sampling uses a hash of `seed` and `identity` (by default a hash of `doc_id` and `text`), so it
    is deterministic across reruns and task retries. Duplicate rows are not deduplicated and get
    the same sampling decision. Nulls are hashed like any other value, and empty texts are sampled
    at their source's rate. Sources without a rate are dropped. All input columns are preserved,
    regardless of their names.
    """
    identity = F.xxhash64("doc_id", "text") if identity is None else identity
    uniform_hash = F.shiftrightunsigned(F.xxhash64(identity, F.lit(seed)), 11) / float(
        1 << 53
    )
    hashed_df = docs_df.select(
        "source", uniform_hash.alias("draw"), F.struct("*").alias("row")
    )
    joined_df = hashed_df.join(
        rates_df.selectExpr("source AS rated", "rate"), F.expr("source <=> rated")
    )
    n_copies = F.expr("int(floor(rate)) + int(draw < rate - floor(rate))")
    return joined_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), n_copies))
    ).select("row.*")


def _compute_budget_per_weight(sources_df: DataFrame, budget_share: float) -> float:
    """Return the budget per unit of weight after allocating to the capped sources.

    Each iteration collects a single row to the driver.
    """
    budget_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * budget_per_weight
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        updated = (
            (budget_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else budget_per_weight
        )
        if updated <= budget_per_weight:
            return budget_per_weight
        budget_per_weight = updated
