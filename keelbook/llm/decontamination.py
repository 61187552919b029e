"""Detect and remove training documents that contain benchmark passages, using a phrase index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelbook.llm.documents import DOCUMENT_KEY, filter_packed_rows, pack_rows
from keelbook.llm.phrase_index import PhraseIndex
from keelbook.llm.steps import materialize_with_cleanup


def measure_contamination(
    index: PhraseIndex,
    items: DataFrame,
    *,
    window: int = 13,
    slop: int = 2,
    min_percent: int = 5,
) -> DataFrame:
    """Measure each indexed row's overlap with the benchmark `items`.

    Returns `doc_id`, `text_hash`, `n_words`, and:

    - `n_hit`: number of words covered by an exact phrase match, each counted once;
    - `item_ids`: sorted, distinct, non-null ids of the items with an exact match;
    - `n_near`: number of words covered by an exact match or one with up to `slop` extra words;
    - `contaminated`: whether `n_hit` is positive and at least `min_percent` percent of `n_words`.

    Null or empty texts are never contaminated, nor is any text when `items` is empty. Duplicate
    rows each get the same result. See `PhraseIndex.search` for the definition of a phrase.
    """
    span = F.struct("start", "end")
    match_stats = (
        index.search(items, window=window, slop=slop)
        .groupBy("segment", "slot")
        .agg(
            _count_covered_words(F.collect_set(F.when(F.col("exact"), span))).alias(
                "n_hit"
            ),
            F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias(
                "item_ids"
            ),
            _count_covered_words(F.collect_set(span)).alias("n_near"),
        )
    )
    joined = index.documents().join(match_stats, ["segment", "slot"], "left")
    return joined.fillna(0, ["n_hit", "n_near"]).select(
        *DOCUMENT_KEY,
        "n_words",
        "n_hit",
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "n_near",
        F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words").alias(
            "contaminated"
        ),
    )


def remove_contaminated(
    docs: DataFrame, items: DataFrame, *, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of `docs` flagged by `measure_contamination`, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        index = PhraseIndex.build(docs)
        report = measure_contamination(
            index, items, window=window, slop=0, min_percent=min_percent
        )
        return report.filter("contaminated").select(*DOCUMENT_KEY).distinct()

    return filter_packed_rows(
        pack_rows(docs),
        materialize_with_cleanup(docs.sparkSession, find_contaminated_keys),
        keep_listed=False,
    )


def _count_covered_words(spans: Column) -> Column:
    """Return the total length of the union of an array of spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        n_added = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct((acc["n"] + n_added).alias("n"), max_end.alias("reach"))

    initial = F.expr("struct(0L AS n, 0L AS reach)")
    return F.aggregate(F.sort_array(spans), initial, merge_span, lambda acc: acc["n"])
