"""Small test corpora. All text is synthetic, and any malformed text is intentional."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ra ten shu vor el an ist qua bre ño zü dé".split()
# Names that collide with the operators' internal or output columns, or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "salt key block bucket document digest content fingerprint label lines count score shard "
    "place owner features seeds coverage first removed_runs prefix_tokens lang_pred a.b"
).split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_lines(*seeds: object) -> str:
    """Generate one line of text per seed."""
    return "\n".join(generate_text(seed, 9) for seed in seeds)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (4, generate_lines("a", "b", "c", "d")),
    (4, generate_lines("a", "b", "c", "d")),
    (5, generate_lines("a", "b", "c", "d").upper()),
    (6, generate_lines("x", "a", "b", "c")),
    (6, "another text under the same id"),
    (None, generate_lines("b", "c", "d", "y")),
    (None, None),
    (-7, "ÄÖÜ İstanbul ΣΑΣ 東京タワー 🙂🙂 ẹ́ \x00\x1c   they're 12,5"),
    (2**62, "one"),
    (8, "a" * 60_000),
    (9, generate_lines(*range(3000))),
    (10, "ab " * 30_000 + "a" * 70),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with ``num_partitions`` partitions."""
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
