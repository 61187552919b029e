"""Identify documents by a composite key, since ids may be null or shared by different texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ("doc_id", "text_hash")


def text_hash() -> Column:
    """Return the hash of `text`, which with `doc_id` forms the key to join results to documents."""
    return F.xxhash64("text").alias("text_hash")


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` (cast to long), `text_hash` and `text`."""
    return docs.select(F.col("doc_id").cast("long"), text_hash(), "text")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash` and all columns nested in `row` to avoid name collisions."""
    return docs.select("doc_id", text_hash(), F.struct("*").alias("row"))


def filter_packed_rows(
    packed_rows: DataFrame, keys: DataFrame, *, keep_listed: bool
) -> DataFrame:
    """Filter the output of `pack_rows` by document key and restore the original columns.

    Keeps the rows that match `keys` if `keep_listed` is true, and the unmatched rows otherwise.
    """
    listed_keys = keys.select(*DOCUMENT_KEY).toDF("listed_id", "listed_hash")
    join_condition = F.expr("doc_id <=> listed_id AND text_hash = listed_hash")
    return packed_rows.join(
        listed_keys, join_condition, "left_semi" if keep_listed else "left_anti"
    ).select("row.*")
