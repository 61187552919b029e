"""Jobs that run the operators on a directory of tables with production settings.

The tables are `documents` (doc_id, text, lang, source), `benchmark` (item_id, text), `embeddings`
(vec_id, embedding, label), `pages` (page_id, url, html), `transcripts` (conv_id, text, labels) and
`findings` (value, before, after, path, is_secret). Each job reports on every row. For operators
that rewrite or tokenize a document, the report contains a digest of the output.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelbook.llm import mixing
from keelbook.llm.chat import fit_transcript_model, parse_transcripts, render_chat
from keelbook.llm.decontamination import measure_contamination
from keelbook.llm.divergence import compute_source_divergences
from keelbook.llm.documents import (
    DOCUMENT_KEY,
    filter_packed_rows,
    pack_rows,
    text_hash,
)
from keelbook.llm.encoding import read_tokenizer
from keelbook.llm.html_extraction import extract_main_text, infer_wrappers
from keelbook.llm.language import fit_and_identify_language
from keelbook.llm.neighbours import find_nearest_neighbours
from keelbook.llm.phrase_index import PhraseIndex
from keelbook.llm.secret_features import build_ngram_dictionary
from keelbook.llm.secret_scan import fit_secret_forest, scan_secrets
from keelbook.llm.simhash import near_duplicate_groups
from keelbook.llm.steps import settle, materialize_with_cleanup
from keelbook.llm.substrings import remove_repeated_windows
from keelbook.llm.token_counts import WordPieceAutomaton, token_counts
from keelbook.llm.token_files import ids_checksum, read_token_files, write_token_files
from keelbook.llm.vector_codes import encode_vectors, fit_codebooks
from keelbook.llm.vector_index import VectorIndex
from keelbook.sources.workspace import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
WINDOW_WORDS = 13
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(id_column: str) -> Column:
    """Flag a deterministic 25% of ids as held out from training. Null ids are never held out."""
    return (F.crc32(F.col(id_column).cast("string").cast("binary")) % 4).eqNullSafe(2)


def predict_languages(docs: DataFrame) -> DataFrame:
    """Fit a language classifier on the documents that are not held out and apply it to all.

    Returns `doc_id`, `text_hash` and the prediction as `verdict`.
    """
    training_label = F.when(~is_held_out("doc_id"), F.col("lang")).alias("lang")
    return fit_and_identify_language(
        docs.select("doc_id", text_hash(), "text", training_label)
    ).drop("lang")


def filter_known_languages(docs: DataFrame) -> DataFrame:
    """Drop the rows that `predict_languages` rejects, preserving all columns."""

    def find_rejected_keys() -> DataFrame:
        return (
            predict_languages(docs)
            .filter("verdict.rejected")
            .select(*DOCUMENT_KEY)
            .distinct()
        )

    return filter_packed_rows(
        pack_rows(docs),
        materialize_with_cleanup(docs.sparkSession, find_rejected_keys),
        keep_listed=False,
    )


def compute_sampling_rates(docs: DataFrame, size: Column | str) -> DataFrame:
    """Compute per-source sampling rates for a corpus-sized mix, assigning weights round-robin."""
    sources = mixing.with_cycling_weights(
        mixing.compute_source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.compute_repetition_rates(
        sources, budget_share=1.0, max_repeats=MAX_REPEATS
    )


def classify_secret_candidates(
    docs: DataFrame, findings: DataFrame, path_column: str
) -> DataFrame:
    """Classify candidate secrets with a forest fitted on `findings` and the corpus's n-grams."""
    forest = fit_secret_forest(findings, build_ngram_dictionary(docs))
    return scan_secrets(docs, forest, path=path_column).drop("text_hash")


def format_chats(transcripts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add `turns` and `chat` columns to the transcripts, using a model fitted on `labelled`."""
    parsed = parse_transcripts(transcripts, fit_transcript_model(labelled))
    return parsed.withColumn("chat", render_chat("turns"))


def export_and_list_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, by default to the shared scratch directory, and return a manifest."""
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        docs, output_dir, read_tokenizer(TOKENIZER, tokenizer_dir), end_id=0
    )
    exported_tokens = read_token_files(spark, output_dir)
    return exported_tokens.select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Held-out rows show how well the model generalises."""
    predictions = predict_languages(read_table(spark, data_dir, "documents"))
    return predictions.withColumn("held_out", is_held_out("doc_id")).selectExpr(
        "doc_id",
        "held_out",
        "verdict.lang AS lang_pred",
        "verdict.score",
        "verdict.rejected",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in an earlier document and report word counts and a text digest."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_windows(docs, window=WINDOW_WORDS).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    doc_sizes = settle(
        read_table(spark, data_dir, "documents").select(
            F.monotonically_increasing_id().alias("row_no"),
            "doc_id",
            "source",
            F.xxhash64("doc_id", "text").alias("identity"),
            mixing.word_count("text").alias("size"),
        )
    )
    rates = compute_sampling_rates(doc_sizes, "size")
    resampled = mixing.resample_documents(doc_sizes, rates, identity=F.col("identity"))
    sampled_sizes = resampled.groupBy("row_no").agg(F.sum("size").alias("taken"))
    return (
        doc_sizes.join(sampled_sizes, "row_no", "left")
        .join(rates.withColumnRenamed("source", "rated"), F.expr("source <=> rated"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )
    )


def secret_scan(
    spark: SparkSession, data_dir: str, *, path_column: str = "source"
) -> DataFrame:
    """Find candidate credentials and classify them with a model fitted on labelled `findings`."""
    docs, findings = (
        read_table(spark, data_dir, name) for name in ("documents", "findings")
    )
    return classify_secret_candidates(docs, findings, path_column)


def token_count(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    automaton = WordPieceAutomaton.from_tokenizer(
        read_tokenizer(TOKENIZER, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    doc_counts = docs.select(
        "doc_id", token_counts(spark, automaton, "text").alias("counts")
    )
    return doc_counts.select("doc_id", "counts.*")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the number of items it matches."""
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    report = measure_contamination(
        index, read_table(spark, data_dir, "benchmark"), window=WINDOW_WORDS
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        VectorIndex.build(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        docs, shingle=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def chat_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw `transcripts` to turns and ChatML, using a model fitted on the labelled rows."""
    transcripts = read_table(spark, data_dir, "transcripts").select(
        "conv_id", "text", "labels"
    )
    chats = format_chats(
        transcripts.drop("labels"), transcripts.filter("labels IS NOT NULL")
    )
    return chats.select("conv_id", "turns", "chat")


def token_output(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as ORC, then read them back to report per-document offsets and checksums."""
    return export_and_list_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's 16-byte code and error, its label's total error and a codebook hash."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(vectors, n_parts=16, n_entries=64, rounds=2, scale=256)
    encoded = settle(encode_vectors(vectors, codebooks).drop("embedding"))
    label_errors = settle(
        encoded.groupBy("label").agg(F.sum("error")).toDF("summed", "label_error")
    )
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return encoded.join(label_errors, F.expr("label <=> summed")).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a wrapper inferred from the pages of its host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    text = F.array_join("blocks", " ")
    return extract_main_text(pages, infer_wrappers(pages)).select(
        "page_id",
        "url",
        text.alias("text"),
        F.length(text).cast("long").alias("n_chars"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise source divergences per language and each source's 10 most distinctive terms."""
    docs = read_table(spark, data_dir, "documents")
    return compute_source_divergences(docs, min_documents=10, n_marking_terms=10)
