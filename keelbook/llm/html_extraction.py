"""Extract the main text of web pages using per-host wrapper induction.

Every page contributes to its host's wrapper. Pages with the same shape (structure) are
pre-aggregated within their input partition. The shapes are then aligned in a three-shuffle tree
aggregation, so no single task receives all of a large host and no HTML is shuffled for inference.
Extraction joins each page to its host's wrapper; Spark broadcasts the wrappers if they are small
enough, and otherwise splits the skewed join partitions of large hosts.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from keelbook.llm.article_slots import article_blocks
from keelbook.llm.batches import iter_utf8_bytes
from keelbook.llm.steps import settle
from keelbook.llm.wrappers import (
    Node,
    to_regex,
    from_json,
    merged,
    prune_wrapper,
    read_page,
    to_json,
)

_N_SALTS = 16
_N_SHAPE_GROUPS = 1024
_WRAPPERS_PER_BATCH = 256
_PARTIAL_WRAPPER_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shape": pa.int64(),
        "salt": pa.int64(),
        "wrapper": pa.string(),
    }
)


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info, port or `www.`, or "" if it has none."""
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    return F.coalesce(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def infer_wrappers(pages: DataFrame, *, max_nodes: int = 2000) -> DataFrame:
    """Infer a serialized `wrapper` for each `host` from all rows of `url` and `html`.

    The result can be saved and reused, and does not depend on row order. Pages without a host or
    HTML are ignored. A wrapper that exceeds `max_nodes` has its rarest optional parts pruned.
    Pruning loses no text, because `extract_main_text` classifies those parts from the page alone.
    """
    valid_pages = pages.select(extract_host("url").alias("host"), "html").where(
        "host != '' AND html != ''"
    )
    shape_wrappers = valid_pages.mapInArrow(
        _infer_partial_wrappers, from_arrow_schema(_PARTIAL_WRAPPER_SCHEMA)
    )
    shape_wrappers = _merge_wrappers(
        shape_wrappers, ["host", "shape", "salt"], max_nodes=None
    )
    salted_wrappers = shape_wrappers.withColumn(
        "salt", F.col("shape") % _N_SHAPE_GROUPS
    )
    group_wrappers = _merge_wrappers(salted_wrappers, ["host", "salt"], max_nodes)
    return settle(
        _merge_wrappers(group_wrappers, ["host"], max_nodes).select("host", "wrapper")
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add a `blocks` column to `pages` with the article's text blocks in document order.

    Each full page is aligned with its host's wrapper, which may have been inferred from other
    pages. Character references are decoded, and Unicode whitespace in a block is collapsed to a
    single space. Null or empty HTML yields no blocks, and duplicate rows yield identical blocks. A
    page without a host or wrapper is used as its own wrapper. Ties between candidate article bodies
    resolve to the first. All rows and columns are preserved, but an existing `blocks` is replaced.
    """

    @F.arrow_udf("array<string>")
    def extract_blocks(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
        parse_wrapper = lru_cache(_WRAPPERS_PER_BATCH)(from_json)
        page_blocks = []
        for html, wrapper in zip(iter_utf8_bytes(pages), iter_utf8_bytes(wrappers)):
            page, texts = read_page(html.decode(errors="replace"))
            aligned = merged(parse_wrapper(wrapper), page) if wrapper else page
            page_blocks.append(
                [texts[block_idx] for block_idx in article_blocks(aligned)]
            )
        return pa.array(page_blocks, pa.list_(pa.string()))

    # Blank out the HTML in the packed row so that it is only shuffled once.
    row = F.struct("*").withField("html", F.lit(""))
    pages_with_host = pages.select(
        row.alias("row"), extract_host("url").alias("host"), "html"
    )
    joined = pages_with_host.join(wrappers.select("host", "wrapper"), "host", "left")
    extracted = joined.select(
        "row", "html", extract_blocks("html", "wrapper").alias("blocks")
    )
    row = (
        F.col("row")
        .withField("html", F.col("html"))
        .withField("blocks", F.col("blocks"))
    )
    return extracted.select(row.alias("row")).select("row.*")


def _infer_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partial wrapper per host and page shape in each batch."""
    salt = TaskContext.get().partitionId() % _N_SALTS
    for batch in batches:
        wrappers: dict[tuple[str, int], Node] = {}
        for host, html in zip(
            batch["host"].to_pylist(), iter_utf8_bytes(batch["html"])
        ):
            page = from_json(to_json(read_page(html.decode(errors="replace"))[0]))
            key = host, xxh3_64_intdigest(to_regex(page).encode()) >> 1
            wrappers[key] = merged(wrappers[key], page) if key in wrappers else page
        yield from _to_record_batches(
            (*key, salt, wrapper) for key, wrapper in wrappers.items()
        )


def _merge_wrappers(
    partial_wrappers: DataFrame, keys: list[str], max_nodes: int | None
) -> DataFrame:
    """Merge the wrappers for each key by aligning them sequentially in `shape` order."""

    def merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, itemgetter(*keys)):
            acc = []
            for (host, shape, salt), shape_rows in groupby(
                group, itemgetter("host", "shape", "salt")
            ):
                wrapper = merged(
                    *acc, reduce(merged, (from_json(r["wrapper"]) for r in shape_rows))
                )
                acc = [prune_wrapper(wrapper, max_nodes) if max_nodes else wrapper]
            yield host, shape, salt, *acc

    sorted_wrappers = partial_wrappers.repartition(*keys).sortWithinPartitions(
        *keys, "shape"
    )
    return sorted_wrappers.mapInArrow(
        lambda batches: _to_record_batches(merge_groups(batches)),
        partial_wrappers.schema,
    )


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    serialized_rows = ((*key, to_json(wrapper)) for *key, wrapper in rows)
    for chunk in batched(serialized_rows, _WRAPPERS_PER_BATCH):
        yield pa.record_batch([*map(list, zip(*chunk))], _PARTIAL_WRAPPER_SCHEMA)
