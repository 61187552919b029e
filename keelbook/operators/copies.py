"""Deduplicate rows in a static table or across all micro-batches of a stream."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per `key`, a non-null integer column shared only by exact duplicates.

    A stream keeps every key in state, so duplicates are dropped however late they arrive. Unlike
    `distinct`, that step shuffles all rows first, so a heavily duplicated row would overload one
    task. To avoid this skew, each task first deduplicates within each of its Arrow batches.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch.column(key).to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
