"""Named queries that each run one operator with production settings on a directory's full tables."""

import os
from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    floor,
    lit,
    log2,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from zonecast.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    language,
    line_dedup,
    quality,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
)
from zonecast.llm.fitting import in_fold
from zonecast.llm.frames import text_or_empty
from zonecast.sources import storage

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048
MIN_SCORE = 0.7
# Each pair is (number of folds, fold held out from training).
QUALITY_TEST_FOLD = (4, 2)
LANGUAGE_TEST_FOLD = (4, 2)
TOXICITY_TEST_FOLD = (3, 1)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and whether it exceeds the context window."""
    num_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", num_bytes)
    docs_with_counts = token_counts.with_prefix_counts(
        docs, _tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    num_tokens = token_counts.token_count()
    return docs_with_counts.select(
        "doc_id",
        "n_bytes",
        num_tokens.alias("n_tokens"),
        (num_tokens > CONTEXT_TOKENS).alias("over_limit"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    groups = exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of at least three lines or 50 words, and report the removed runs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    num_lines_removed = _array_sum(
        "removed_runs", lambda run: run.last_line - run.first_line + 1
    )
    return line_dedup.remove_repeated_runs(docs).withColumn(
        "n_lines_removed", num_lines_removed
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array([sha256(ids).hexdigest() for ids in packed], pa.string())

    vocabulary = load_encoding_vocabulary(tokenizer_dir)
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring dedup counts (50-byte minimum) and the remaining text's digest."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), 50
    )
    removed_bytes = _array_sum("removed", lambda span: span.end - span.start)
    return deduplicated.select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report the matched item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "item_id", "coverage", "tiles")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return _score_documents(docs, model.score(), in_fold(*QUALITY_TEST_FOLD))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_TEST_FOLD)
    predictions = language.fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_TEST_FOLD)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity(
        docs, labels.select("doc_id", col("toxic").alias("label"))
    )
    return _score_documents(docs, model.score(), held_out)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit the production model on ``labels.quality``, with a log2 size bucket as its only metadata."""
    size_bucket = floor(log2(octet_length(text_or_empty())))
    labels = labels.select("doc_id", col("quality").alias("label"))
    return quality.fit_quality(
        docs, labels.filter(~in_fold(*QUALITY_TEST_FOLD)), [size_bucket]
    )


def load_encoding_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return byte_bpe.Vocabulary.load(_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table from ``data_dir``."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def _tokenizer_path(file_name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def _score_documents(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def _array_sum(array_col: str, get_value: Callable[[Column], Column]) -> Column:
    return aggregate(array_col, lit(0).cast("long"), lambda acc, x: acc + get_value(x))
