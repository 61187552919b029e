"""Five-stage pipeline that converts raw documents into token files for training.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, including extra columns of any name. Every stage
processes text of any length without truncation and returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keelbook.llm import jobs
from keelbook.llm.decontamination import remove_contaminated
from keelbook.llm.mixing import resample_documents, word_count
from keelbook.llm.simhash import near_duplicate_groups, deduplicate_by_group
from keelbook.llm.steps import materialize_with_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not resemble any language in the corpus.

    Null and empty texts are dropped. Rows with a null `lang` do not contribute to the language
    profiles but are still scored. Duplicate rows get the same result.
    """
    return jobs.filter_known_languages(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near duplicates.

    Documents are ordered by ascending id, nulls last. Exact duplicate rows are reduced to one, and
    all texts that are null or contain no words are treated as a single group.
    """
    groups = near_duplicate_groups(
        docs, shingle=jobs.SHINGLE_WORDS, max_distance=jobs.MAX_BIT_DISTANCE
    )
    return deduplicate_by_group(docs, groups)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text matches benchmark passages.

    Null and empty texts are kept, and null benchmark items match nothing. Duplicate rows get the
    same result.
    """
    benchmark = jobs.read_table(spark, sf_dir, "benchmark")
    return remove_contaminated(docs, benchmark, window=jobs.WINDOW_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of words.

    A null source is treated as a separate source, and a null text has zero words. Duplicate rows
    are each counted and get the same sampling result.
    """
    return resample_documents(
        docs, jobs.compute_sampling_rates(docs, word_count("text"))
    )


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and return a listing of their documents.

    Every row is written, including duplicates. A null or empty text yields only the end token id.
    """
    return jobs.export_and_list_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
