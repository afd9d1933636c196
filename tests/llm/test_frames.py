"""Tests for shared DataFrame utilities (salted joins, durable materialization) and the CLI."""

import pyarrow as pa
from pyspark.sql.functions import col, expr, spark_partition_id, when

from tests.llm.made_up_corpus import sort_rows
from tests.support import physical_plan
from zonecast.llm.__main__ import main
from zonecast.llm.frames import (
    bloom_might_contain,
    apply_text_udf,
    salted_join,
    materialize_bucketed,
)


def test_salted_join_spreads_hot_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") < 8000, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(8500).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", ["id"]).withColumn(
        "task", spark_partition_id()
    )
    partition_counts = (
        joined_df.filter("value = -key").groupBy("task").count().collect()
    )
    assert sum(count for _, count in partition_counts) == 8500
    # The hot key is split into eight salt buckets of about 1,000 rows, which are hash-partitioned.
    assert max(count for _, count in partition_counts) < 4000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    matched = {
        key
        for (key,) in df.filter(bloom_might_contain(spark.range(5000), "id")).collect()
    }
    assert matched >= set(range(5000)) and len(matched) < 5500
    assert df.filter(~bloom_might_contain(spark.range(0), "id")).count() == 100_000


def test_bucketed_table_avoids_shuffle_and_survives_executor_loss(spark):
    df = spark.range(100).repartition(5).withColumn("block", col("id") % 7)
    totals = materialize_bucketed(df, "block").groupBy("block").sum("id")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert "Exchange" not in physical_plan(totals) and spark.catalog.listTables() == []
    assert sort_rows(totals.collect()) == [(n, sum(range(n, 100, 7))) for n in range(7)]


def test_text_udf_limits_batch_size_without_splitting_texts(spark):
    docs = spark.range(1, 40, numPartitions=1).withColumn(
        "text", expr("repeat('é', 100 * id)")
    )

    def get_byte_lengths(texts):
        assert len(texts) == 1 or sum(map(len, texts)) <= 5000
        return pa.array(map(len, texts))

    result = docs.select(
        "id", apply_text_udf(get_byte_lengths, "long", call_bytes=5000)
    )
    assert sorted(result.collect()) == [(n, 200 * n) for n in range(1, 40)]


def test_cli_saves_query_result(spark, sample_dir, sample_rows, tmp_path):
    main(["exact_copies", "--data-dir", sample_dir, "--save", str(tmp_path / "copies")])
    assert spark.read.parquet(str(tmp_path / "copies")).count() == len(sample_rows)
