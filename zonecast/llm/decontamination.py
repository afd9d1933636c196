"""Detect benchmark items in documents, even when reordered, using greedy string tiling.

A seed is the hash of ``min_match`` consecutive words, and a tile is built from seeds shared by an
item and a document. Shared seeds are found with joins, so the benchmark can be any size. Two
lossless optimisations keep the joins small: a fixed-size bitmap filters out most seeds that occur
in no item, and candidate generation skips each item's most frequent seeds, which together could
not reach the coverage threshold (prefix filtering).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    inline_outer,
    isnull,
    lit,
    min_by,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from zonecast.llm.arrays import list_array, struct_array
from zonecast.llm.frames import (
    exclude_documents,
    document_key,
    apply_text_udf,
    salted_join,
    join_document_results,
)
from zonecast.llm.tiling import greedy_tiles
from zonecast.llm.words import Words
from zonecast.sources.workspace import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5
BITMAP_BITS = 26
TILES_TYPE = "array<struct<item_word: int, doc_word: int, length: int>>"


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``contaminated``: whether tiles cover at least ``min_coverage`` of any item's words.

    ``benchmark`` has ``item_id`` and ``text``. Words are case-insensitive runs of letters and
    digits. A tile spans at least ``min_match`` words, so null, empty and shorter texts never match.
    Contaminated rows also get the ``item_id``, ``coverage`` and ``tiles`` of the best-matching
    item, with ties broken by smallest id; these columns are null for other rows. Items with the
    same word sequence are deduplicated. All rows are returned with their other columns, including
    duplicate rows and rows with null or non-unique ids.
    """
    overlaps = _find_overlaps(docs, benchmark, min_match, min_coverage)
    sort_key = struct(-col("coverage"), isnull("item_id"), "item_id", "item")
    best_match = min_by(struct("item_id", "coverage", "tiles"), sort_key)
    return join_document_results(
        docs,
        overlaps.groupBy("document").agg(best_match.alias("best")),
        lambda result: {
            "contaminated": result.isNotNull(),
            **{name: result.best[name] for name in ("item_id", "coverage", "tiles")},
        },
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag and return the rest unchanged."""
    return exclude_documents(
        docs, _find_overlaps(docs, benchmark, min_match, min_coverage)
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the (document, item) pairs whose tile coverage is at least ``min_coverage``."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = materialize(_prepare_benchmark_items(benchmark, min_match))
    hits = materialize(
        _filter_seeds_by_bitmap(docs, _build_seed_bitmap(items), min_match)
    )
    rare_seeds = _select_rare_seeds(items, hits, min_match, min_coverage)
    pairs = (
        salted_join(hits, rare_seeds, "seed", ["document"])
        .select("document", "item")
        .distinct()
    )
    pairs = materialize(salted_join(pairs, items, "item", ["document"]))
    item_seeds = pairs.select(
        "document", "item", posexplode("seeds").alias("item_word", "seed")
    )
    shared_seeds = (
        item_seeds.dropDuplicates(["document", "item", "seed"])
        .join(hits.hint("merge"), ["document", "seed"])
        .groupBy("document", "item")
        .agg(collect_set(array("doc_word", "item_word")).alias("shared"))
    )

    @arrow_udf(TILES_TYPE)
    def compute_tiles(words: pa.Array, seeds: pa.Array) -> pa.Array:
        fields = dict.fromkeys(["item_word", "doc_word", "length"], pa.int32())
        tiles = [
            _tile_item(item.as_py(), matches.as_py(), min_match)
            for item, matches in zip(words, seeds)
        ]
        return pa.array(tiles, pa.list_(pa.struct(fields)))

    joined = pairs.join(shared_seeds.hint("merge"), ["document", "item"])
    covered_words = aggregate("tiles", lit(0), lambda acc, tile: acc + tile["length"])
    tiled = joined.withColumn("tiles", compute_tiles("words", "shared")).select(
        "document",
        "item",
        "item_id",
        "tiles",
        (covered_words / size("words")).alias("coverage"),
    )
    return materialize(tiled).filter(col("coverage") >= min_coverage)


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def hash_words_and_ngrams(texts: list[bytes]) -> pa.Array:
        words = Words(texts)
        starts, seeds = words.sequences(min_match)
        return struct_array(
            words=list_array(words.offsets, words.hashes().view(np.int64)),
            seeds=list_array(
                np.searchsorted(starts, words.offsets), seeds.view(np.int64)
            ),
        )

    hashed = apply_text_udf(
        hash_words_and_ngrams, "words array<long>, seeds array<long>"
    ).alias("hashed")
    items = benchmark.select("item_id", hashed).groupBy("hashed.words", "hashed.seeds")
    return items.agg(F.min("item_id").alias("item_id")).withColumn(
        "item", xxhash64("words")
    )


def _build_seed_bitmap(items: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by each seed's top ``BITMAP_BITS`` bits (8 MB for any benchmark)."""
    slots = items.select(explode("seeds").alias("seed")).select(
        shiftrightunsigned("seed", 64 - BITMAP_BITS).alias("slot")
    )
    bitmasks = slots.groupBy(shiftright("slot", 6)).agg(
        expr("bit_or(1L << int(slot % 64))")
    )
    indices, bits = (column.to_numpy() for column in bitmasks.toArrow().columns)
    bitmap = np.zeros(1 << BITMAP_BITS - 6, "<i8")
    bitmap[indices] = bits
    return bitmap.view(np.uint8)


def _filter_seeds_by_bitmap(
    docs: DataFrame, bitmap: np.ndarray, min_match: int
) -> DataFrame:
    def find_candidate_seeds(texts: list[bytes]) -> pa.Array:
        words = Words(texts)
        starts, seeds = words.sequences(min_match)
        slots = (seeds >> 64 - BITMAP_BITS).view(np.int64)
        hit_indices = np.flatnonzero(bitmap[slots >> 3] >> (slots & 7) & 1)
        starts = starts[hit_indices]
        seeds = seeds[hit_indices].view(np.int64)
        positions = (starts - words.offsets[words.rows[starts]]).astype(np.int32)
        offsets = np.searchsorted(starts, words.offsets)
        return list_array(offsets, struct_array(doc_word=positions, seed=seeds))

    seeds = apply_text_udf(
        find_candidate_seeds, "array<struct<doc_word: int, seed: long>>"
    )
    doc_seeds = docs.select(document_key().alias("document"), seeds.alias("seeds"))
    # A plain ``inline`` would make Spark evaluate the UDF twice, once to filter out empty arrays.
    return doc_seeds.select("document", inline_outer("seeds")).dropna(subset="seed")


def _select_rare_seeds(
    items: DataFrame, hits: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select each item's rarest seeds; a contaminated document must contain at least one."""
    min_words = greatest(floor(size("words") * min_coverage), lit(1)).cast("int")
    seeds = items.select(
        "item", min_words.alias("needed"), posexplode("seeds").alias("at", "seed")
    )
    seeds = seeds.join(hits.groupBy("seed").count().hint("merge"), "seed")
    seeds = materialize(seeds.withColumn("commonness", struct("count", "seed")))
    words = seeds.withColumn(
        "word", explode(sequence("at", col("at") + (min_match - 1)))
    )
    max_freqs = words.groupBy("item", "needed", "word").agg(
        F.max("commonness").alias("commonness")
    )
    cutoff = try_element_at(sort_array(collect_list("commonness"), asc=False), "needed")
    cutoffs = max_freqs.groupBy("item", "needed").agg(cutoff.alias("limit"))
    rare_seeds = seeds.join(cutoffs.hint("merge"), "item").filter(
        col("commonness") <= col("limit")
    )
    return rare_seeds.select("seed", "item")


def _tile_item(
    item: list[int], matches: list[list[int]], min_match: int
) -> list[tuple[int, int, int]]:
    """Tile an item using only the document words in shared seeds, since no others can match."""
    doc_words = {
        pos + i: item[item_pos + i]
        for pos, item_pos in matches
        for i in range(min_match)
    }
    positions = sorted({*doc_words, *(pos + 1 for pos in doc_words)})
    tiles = greedy_tiles(item, [doc_words.get(pos) for pos in positions], min_match)
    return [(item_pos, positions[pos], length) for item_pos, pos, length in tiles]
