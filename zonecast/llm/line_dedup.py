"""Deduplicate runs of lines by winnowing (Schleimer et al., 2003), using only SQL functions.

A window is ``min_run`` consecutive lines, or fewer lines with at least ``min_words`` words. Its
minimum line hash is its fingerprint, so identical windows always share one. Only positions with a
shared fingerprint become candidates. Each is expanded into every window that contains it, and each
window is matched to its earliest occurrence. This finds every duplicate without a pairwise
comparison of all occurrences of a frequent line. Overlapping or adjacent matches are then merged
into maximal runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    get,
    inline,
    lit,
    min_by,
    nullif,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from zonecast.llm.frames import (
    MAX_ID,
    document_key,
    salted_join,
    temp_column_name,
    text_or_empty,
    join_document_results,
)
from zonecast.sources.workspace import materialize

MIN_RUN = 3
MIN_WORDS = 50
WHITESPACE_CHARS = " \t\r\f\v"
WORD_PATTERN = r"(?U)\S+"
RUNS_TYPE = (
    "array<struct<first_line: int, last_line: int, source_id: long, source_line: int>>"
)


def remove_repeated_runs(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first occurrence.

    A run qualifies if it has at least ``min_run`` lines, or at least ``min_words`` words in any
    number of lines, since one line may be a whole paragraph. Words are separated by whitespace.

    Occurrences are ordered by document id, then line number, so the first occurrence of a line is
    always kept. Lines are split on line feeds, trimmed of surrounding whitespace and compared by
    64-bit hash. Blank lines neither count towards a run nor break it.

    Returns every row with a ``removed_runs`` column: each run's zero-based first and last line, and
    the document and line where its start first occurred. Null texts stay null. Null ids sort last,
    different texts with the same id are ordered by hash, and rows with the same id and text count
    as one document. Other columns pass through.
    """
    return _remove_runs(docs, min_run, min_words, "removed_runs")


def drop_repeated_runs(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """Like :func:`remove_repeated_runs`, but add no column and drop rows that become blank."""
    runs_col = temp_column_name()
    has_content = btrim("text", lit(WHITESPACE_CHARS + "\n")) != ""
    deduplicated = _remove_runs(docs, min_run, min_words, runs_col)
    return deduplicated.filter((size(runs_col) == 0) | has_content).drop(runs_col)


def _remove_runs(
    docs: DataFrame, min_run: int, min_words: int, runs_col: str
) -> DataFrame:
    if min_run < 1:
        raise ValueError("a run has at least one line")
    hashed = materialize(_hash_lines(docs))
    shared = _find_shared_positions(
        materialize(_select_fingerprints(hashed, min_run, min_words))
    )
    candidates = hashed.join(shared.hint("merge"), "document")
    windows = materialize(_expand_candidate_windows(candidates, min_run, min_words))
    docs_with_runs = join_document_results(
        docs,
        _merge_into_runs(_find_duplicate_windows(windows)),
        lambda result: {runs_col: coalesce(result.runs, array().cast(RUNS_TYPE))},
    )
    # Bind the lines to a lambda argument so the text is split once rather than on every lookup.
    remaining_text = transform(
        array(split("text", "\n")), lambda lines: _remaining_text(lines, runs_col)
    )[0]
    return docs_with_runs.withColumn(
        "text", when(size(runs_col) > 0, remaining_text).otherwise(col("text"))
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the hash, line number and word count of each non-blank line, per document."""

    def build_line_struct(line: Column, line_num: Column) -> Column:
        word_count = regexp_count(line, lit(WORD_PATTERN)).alias("words")
        return struct(
            xxhash64(line).alias("hash"), line_num.alias("number"), word_count
        )

    trimmed = transform(
        split(text_or_empty(), "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS))
    )
    lines = transform(
        trimmed,
        lambda line, line_num: when(line != "", build_line_struct(line, line_num)),
    )
    hashed = docs.select(
        document_key().alias("document"), array_compact(lines).alias("lines")
    )
    return hashed.dropDuplicates(["document"])


def _select_fingerprints(hashed: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Select each window's minimum hash and its position, breaking ties by earliest position."""

    def select_positions(length: int) -> Column:
        def find_min_position(start: Column) -> Column:
            hashes = _window_hashes(start, length)
            return start + array_position(hashes, array_min(hashes)).cast("int") - 1

        all_positions = transform("lines", lambda _, position: position)
        return transform(
            _window_starts(all_positions, length, min_run, min_words), find_min_position
        )

    def build_fingerprint(position: Column) -> Column:
        return struct(_line_at(position).hash.alias("mark"), position.alias("position"))

    selected_positions = array_distinct(
        concat(*map(select_positions, range(1, min_run + 1)))
    )
    return hashed.select(
        "document", inline(transform(selected_positions, build_fingerprint))
    )


def _find_shared_positions(fingerprints: DataFrame) -> DataFrame:
    """Return, per document, the positions of fingerprints that occur more than once in the corpus."""
    repeated = fingerprints.groupBy("mark").count().filter("count > 1").select("mark")
    shared = salted_join(fingerprints, repeated, "mark", ["document", "position"])
    return shared.groupBy("document").agg(collect_list("position").alias("positions"))


def _expand_candidate_windows(
    shared: DataFrame, min_run: int, min_words: int
) -> DataFrame:
    """Return every window that contains the position of a shared fingerprint."""

    def build_windows(length: int) -> Column:
        def build_window_struct(start: Column) -> Column:
            return struct(
                _window_hashes(start, length).alias("hashes"),
                _line_at(start).number.alias("first_line"),
                _line_at(start + (length - 1)).number.alias("last_line"),
            )

        start_ranges = transform(
            "positions", lambda position: sequence(position - (length - 1), position)
        )
        starts = array_distinct(flatten(start_ranges))
        return transform(
            _window_starts(starts, length, min_run, min_words), build_window_struct
        )

    return shared.select(
        "document", inline(concat(*map(build_windows, range(1, min_run + 1))))
    )


def _window_starts(
    positions: Column, length: int, min_run: int, min_words: int
) -> Column:
    """Filter ``positions`` to those that start a valid, in-bounds window of ``length`` lines."""

    def is_valid_start(start: Column) -> Column:
        in_bounds = start.between(0, size("lines") - length)
        if length == min_run:
            return in_bounds
        return in_bounds & (
            sum(_line_at(start + offset).words for offset in range(length)) >= min_words
        )

    return F.filter(positions, is_valid_start)


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return windows that duplicate an earlier one, with the first occurrence as ``source``."""
    location = struct("document", "first_line")
    earliest = windows.groupBy("hashes").agg(F.min(location).alias("source"))
    matches = salted_join(windows, earliest, "hashes", ["document", "first_line"])
    return matches.filter(location > col("source")).drop("hashes")


def _merge_into_runs(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("document").orderBy("first_line", "last_line")
    # Use a running maximum: matches can be nested, so the previous one may not end last.
    prev_max_end = F.max("last_line").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    after_gap = col("first_line") > prev_max_end + 1
    with_run_ids = matches.withColumn("gap", after_gap).withColumn(
        "run", count_if("gap").over(window_spec)
    )
    # Take the source from the longest match that starts the run.
    source = min_by("source", struct("first_line", -col("last_line")))
    run = struct(
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
        nullif(source.document.rank, lit(MAX_ID)).alias("source_id"),
        source.first_line.alias("source_line"),
    )
    runs = with_run_ids.groupBy("document", "run").agg(run.alias("span"))
    return runs.groupBy("document").agg(sort_array(collect_list("span")).alias("runs"))


def _remaining_text(lines: Column, runs_col: str) -> Column:
    removed_ranges = transform(
        runs_col, lambda run: sequence(run.first_line, run.last_line)
    )
    remaining_line_nums = array_except(
        sequence(lit(0), size(lines) - 1), flatten(removed_ranges)
    )
    return array_join(
        transform(remaining_line_nums, lambda line_num: get(lines, line_num)), "\n"
    )


def _line_at(position: Column) -> Column:
    return get("lines", position)


def _window_hashes(start: Column, length: int) -> Column:
    return array(*(_line_at(start + offset).hash for offset in range(length)))
