"""Corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve the input columns, including any extra ones.
Null text is treated as empty, null and duplicate ids are handled as described in
:mod:`zonecast.llm`, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from zonecast.llm import byte_bpe, decontamination, line_dedup, queries, simhash
from zonecast.llm.frames import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. With no labels, all documents are dropped."""
    model = queries.fit_quality_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() >= queries.MIN_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines, drop documents left blank, and recompute ``n_chars``."""
    deduped_df = line_dedup.drop_repeated_runs(docs)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``token_ids``, token count and decoded ``text``."""
    vocabulary = queries.load_encoding_vocabulary()
    return byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
