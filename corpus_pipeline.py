"""Convert raw documents to training tokens in five stages, each writing a Parquet table.

Run it as ``spark-submit corpus_pipeline.py TABLES OUT``. ``TABLES`` contains ``documents.parquet``
and ``benchmark.parquet``. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from layerlake.llm import bpe, language
from layerlake.llm.decontamination import drop_contaminated
from layerlake.llm.near_duplicates import drop_near_duplicates
from layerlake.llm.queries import WORD_TOKENIZER, read_table
from layerlake.llm.substrings import remove_repeated_passages
from layerlake.llm.tokenizer import tokenizer_path
from layerlake.operators.execution import scratch_table
from layerlake.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labeled documents and drop those it cannot classify.

    A document is dropped if its text is null, has no letters, or is not clearly in one language.
    A null ``lang`` alone does not exclude it.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that already occur earlier in the corpus, and update ``n_chars``.

    A document is dropped if the removal leaves it with no words. Documents with nothing to
    remove, including null and empty ones, pass through unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select(struct("*").alias("row"), "doc_id", "text")
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = col("n_removed_words") == 0
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids``, token count and decoded-text hash per row. Null text counts as empty."""
    encoded_df = bpe.encode(docs, tokenizer_path(WORD_TOKENIZER), decoded=True)
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_overlaps),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Their tables are kept below ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("out", help="a new folder for the tokens")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.out)
