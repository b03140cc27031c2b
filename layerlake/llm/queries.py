"""Predefined corpus processing jobs. Each takes a SparkSession and the input data directory.

The input tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerlake.llm import bpe, language, licenses, masked_lm, quality
from layerlake.llm.decontamination import find_contamination
from layerlake.llm.near_duplicates import jaccard_classes
from layerlake.llm.substrings import remove_repeated_passages
from layerlake.llm.tokenizer import tokenizer_path
from layerlake.llm.warc_reader import read_warc, resolve_revisits
from layerlake.llm.warc_writer import PAGE_ID_FIELD, write_warc
from layerlake.operators.execution import scratch_table
from layerlake.session import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
# Hold out a quarter of the documents, by id checksum, to evaluate language identification accuracy.
_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 = 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_sql = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return find_contamination(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_sql}, 256) AS items_sha256",
        "contaminated",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    return bpe.encode(docs, tokenizer, packed=True, decoded=True).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of common licence notices, all labels, and the score for each document."""
    scanned_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice.phrase.isin(*licenses.BASE_PHRASES)
    )
    return scanned_df.withColumn("base", base_notices).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(flatten(base.labels))), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, using 5-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_classes(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base and learned quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    statistics = scratch_table(quality.with_text_statistics(docs).drop("text"))
    rules = quality.learn_quality_rules(
        statistics, read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = quality.apply_quality_rules(statistics, rules)
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarise each page's record."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records_df = read_warc(spark, warc_dir).selectExpr(
        f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "record_id",
        "refers_to_record",
    )
    original_cols = ("page_id", "payload_bytes", "payload_digest")
    return resolve_revisits(scratch_table(records_df), *original_cols).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the holdout set and null ids from training."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(f"NOT ({_HOLDOUT_CONDITION})"))
    return language.identify_language(docs, model).selectExpr(
        "doc_id", f"({_HOLDOUT_CONDITION}) IS TRUE AS held_out", "lang_pred", "score"
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = masked_lm.score_documents(docs, masked_lm.train_masked_model(docs))
    return scored_df.select(
        "doc_id", "n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate passages from each document and report the removed spans."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "n_removed_words", "removed_spans", "text")
