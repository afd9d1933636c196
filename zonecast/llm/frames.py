"""Shared DataFrame helpers for corpus operators: text UDFs, document keys and skew-safe joins."""

import itertools
import math
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from zonecast.llm.arrays import iter_block_slices, release_memory
from zonecast.sources.workspace import new_scratch_folder

MAX_ID = 2**63 - 1
UDF_BATCH_BYTES = 256 << 10
BLOOM_LIMIT_SETTING = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"
BLOOM_BITS_PER_KEY, MIN_BLOOM_BITS_PER_KEY = 16, 5
BLOOM_KEYS_PER_TASK = 1_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def id_sort_key() -> Column:
    """Return a sort key for ``doc_id`` that orders nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_ID))


def document_key() -> Column:
    """Identifies and orders documents, also where ids are null or shared by different texts."""
    return struct(
        id_sort_key().alias("rank"), xxhash64(text_or_empty()).alias("text_hash")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt(spark: SparkSession, *columns: Column | str) -> Column:
    """Hash ``columns`` into a salt with as many possible values as there are shuffle partitions."""
    return pmod(xxhash64(*columns), lit(shuffle_partitions(spark))).alias("salt")


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    call_bytes: int = UDF_BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one value per document.

    ``func`` receives a list of complete texts as UTF-8 bytes, plus an Arrow array for each extra
    column. The default ``call_bytes`` is small enough for each call's arrays to fit in CPU cache.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            for block in iter_block_slices(
                texts, call_bytes, max_rows=1 + (call_bytes >> 10)
            ):
                yield func(
                    texts[block].to_pylist(), *(array[block] for array in extra_arrays)
                )
        release_memory()

    return arrow_udf(apply, return_type)(
        struct(text_or_empty().cast("binary"), *extra_cols)
    )


def iter_numbered_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches into blocks by ``text`` size and assign unique ids. Must run inside a task.

    Block ids depend on the partitioning, so materialize the blocks before reusing them.
    """
    block_ids = itertools.count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for block in iter_block_slices(batch["text"], block_bytes):
            yield next(block_ids), batch[block]
            release_memory()


def with_derived_columns(
    rows: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add or replace columns derived from ``value``, which is evaluated once per row."""
    temp_col = temp_column_name()
    return (
        rows.withColumn(temp_col, value)
        .withColumns(derive_columns(col(temp_col)))
        .drop(temp_col)
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` to the documents and add or replace columns derived from it.

    ``results`` must have at most one row per ``document`` key. ``derive_columns`` receives that
    row as a struct, which is null for unmatched documents.
    """
    key = temp_column_name()
    result_col = temp_column_name()
    result_structs = results.select(
        col("document").alias(key), struct("*").alias(result_col)
    ).hint("merge")
    # Compute the join key first so that texts are shuffled only if they are used downstream.
    joined = docs.withColumn(key, document_key()).join(result_structs, key, "left")
    return joined.withColumns(derive_columns(col(result_col))).drop(key, result_col)


def select_distinct_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents whose key appears in ``results.document``, deduplicated by that key."""
    key = temp_column_name()
    row_num_col = temp_column_name()
    # Stored keys have nullable fields. Cast up front, as a cast in the join would reshuffle texts.
    keyed = docs.withColumn(
        key, document_key().cast(results.schema["document"].dataType)
    )
    ranked = keyed.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return (
        ranked.filter(col(row_num_col) == 1)
        .join(_distinct_document_keys(results, key), key)
        .drop(key, row_num_col)
    )


def exclude_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents whose key does not appear in ``results.document``."""
    key = temp_column_name()
    keyed = docs.withColumn(key, document_key())
    return keyed.join(_distinct_document_keys(results, key), key, "left_anti").drop(key)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join arbitrarily skewed ``rows`` to a lookup table with few rows per key.

    Rows are salted by ``salt_cols``. Each lookup row is replicated only for the salts that occur
    with its key, so rare keys add no replication and no list of hot keys is needed.
    """
    salted = rows.select("*", salt(rows.sparkSession, *salt_cols))
    replicated = salted.select(key, "salt").distinct().join(lookup.hint("merge"), key)
    return salted.join(replicated.hint("merge"), [key, "salt"], how).drop("salt")


def bloom_might_contain(df: DataFrame, key: str) -> Column:
    """Return a Bloom filter predicate on the ``key`` values in ``df``, to filter without a shuffle.

    False positives are possible, false negatives are not. Spark caps the filter size at
    ``BLOOM_LIMIT_SETTING``, 8 MB by default. If there are too many keys for that size, the
    predicate is always true. ``df`` is scanned more than once.
    """
    spark = df.sparkSession
    key_count = max(1, df.select(approx_count_distinct(key)).first()[0])
    if key_count * MIN_BLOOM_BITS_PER_KEY > int(spark.conf.get(BLOOM_LIMIT_SETTING)):
        return lit(True)
    # PySpark does not expose Spark's two Bloom filter expressions, so build them through the JVM.
    expressions = spark._jvm.org.apache.spark.sql.catalyst.expressions
    to_java_column = spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column
    to_expression = spark._jsparkSession.expression
    key_hash = to_expression(xxhash64(key)._jc)
    num_items = to_expression(lit(key_count).cast("long")._jc)
    num_bits = to_expression(lit(key_count * BLOOM_BITS_PER_KEY).cast("long")._jc)
    bloom_agg = expressions.aggregate.BloomFilterAggregate(
        key_hash, num_items, num_bits
    ).toAggregateExpression()
    # Use few partitions: each task builds a full-size filter and a single task merges them all.
    keys = df.select(key).repartition(math.ceil(key_count / BLOOM_KEYS_PER_TASK))
    bloom = keys.select(Column(to_java_column(bloom_agg)).alias("bloom")).scalar()
    might_contain = expressions.BloomFilterMightContain(
        to_expression(bloom._jc), key_hash
    )
    # The Bloom filter is null when the input is empty.
    return coalesce(Column(to_java_column(might_contain)), lit(False))


def written(rows: DataFrame) -> DataFrame:
    """Materialize rows as Parquet in the shared folder to avoid recomputation and refresh stats."""
    path = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`written`, but bucket by ``key`` so joins and aggregations on it avoid a shuffle."""
    spark = rows.sparkSession
    table_name = f"scratch{temp_column_name()}"
    writer = rows.write.format("parquet").bucketBy(shuffle_partitions(spark), key)
    writer.options(path=new_scratch_folder(spark), compression="zstd").saveAsTable(
        table_name
    )
    table = spark.table(table_name)
    # The plan has already resolved files and buckets. Dropping an external table keeps its data.
    spark.sql(f"DROP TABLE {table_name}")
    return table


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _distinct_document_keys(results: DataFrame, name: str) -> DataFrame:
    return results.select(col("document").alias(name)).distinct().hint("merge")
