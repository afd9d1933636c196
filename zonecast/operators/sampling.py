"""Deterministic uniform sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64


def sample_rows(df: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Sample ``sample_size`` rows of a Parquet table without replacement, or all if it has fewer.

    Rows are ordered by a seeded hash of their content, file name and row index. Duplicate rows are
    therefore sampled independently, and neither partitioning nor task retries affect the result.
    Each task keeps only its ``sample_size`` lowest hashes, which avoids a full shuffle.
    """
    file_metadata = df.metadataColumn("_metadata")
    row_hash = xxhash64(
        lit(seed), file_metadata["file_name"], file_metadata["row_index"], *df.columns
    )
    return (
        df.select("*", row_hash.alias("lot"))
        .orderBy("lot")
        .limit(sample_size)
        .drop("lot")
    )
