"""Line-level deduplication of a corpus, using sliding windows of consecutive lines.

Every window of three lines is hashed. The first occurrence of each window is kept, ordered by
document id and then by position. Later occurrences, in any document, are merged into spans and
removed. Duplicate detection shuffles only hashes; texts are shuffled once, to join with the spans.

Lines are split on ``\\n`` and compared after trimming ASCII whitespace. Blank lines do not count
towards the window size, and are removed only if they fall inside a removed window.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    array_sort,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfwatch.llm.documents import WORD_PATTERN, document_key, row_struct
from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.skew import KeyProfile
from shelfwatch.storage.scratch import materialize_with_count, materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def find_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the removed spans for each input row.

    ``removed`` lists the spans by their zero-based ``first`` and ``last`` line, and
    ``n_removed_lines`` is how many of the ``n_lines`` they cover. A null text stays null and has no
    lines. A text shorter than a window is unchanged, and one with all lines removed becomes empty.
    Rows with the same id and text count as one document and get the same result. Null ids sort
    last.
    """
    spans = col("removed")
    removed_lines = aggregate(
        spans, lit(0), lambda acc, span: acc + span.last - span.first + 1
    )
    return _with_duplicate_spans(docs, ["doc_id", "text"], window_lines).select(
        "doc_id",
        _remove_spans(col("text"), spans).alias("text"),
        coalesce(array_size(_split_lines(col("text"))), lit(0)).alias("n_lines"),
        removed_lines.alias("n_removed_lines"),
        spans,
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Deduplicate texts as ``find_repeated_lines`` does, preserving all input columns.

    A document that loses all its words is dropped. ``n_chars``, if present, is recomputed for
    modified texts.
    """
    is_modified = F.size("removed") > 0
    row = col("row").withField("text", col("left"))
    if "n_chars" in docs.columns:
        length = F.length("left").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, length).otherwise(col("row.n_chars"))
        )
    # Use a generator so the text is evaluated once for both the filter and the output.
    deduped_text = explode(array(_remove_spans(col("row.text"), col("removed"))))
    return (
        _with_duplicate_spans(docs, [row_struct()], window_lines)
        .withColumn("left", deduped_text)
        .where(~is_modified | col("left").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def _with_duplicate_spans(
    docs: DataFrame, passthrough_cols: list[str | Column], window_lines: int
) -> DataFrame:
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    windows, window_count = materialize_with_count(
        _hash_line_windows(docs, window_lines)
    )
    position = struct("key", "first")
    duplicate_windows = materialize(
        windows.groupBy("window")
        .agg(F.min(position).alias("earliest"), count("*").alias("occurrences"))
        .where("occurrences > 1")
    )
    profile = KeyProfile.of(windows, ["window"], window_count)
    occurrences = lookup_join(windows, duplicate_windows, ["window"], "inner", profile)
    sorted_windows = array_sort(collect_set(struct("first", "last")))
    spans = materialize(
        occurrences.where(position != col("earliest"))
        .groupBy("key")
        .agg(_let(sorted_windows, _merge_windows).alias("removed"))
    )
    # Avoid a broadcast: span arrays compress so well that their size on disk understates memory use.
    keyed_docs = docs.select(document_key(), *passthrough_cols)
    joined = lookup_join(keyed_docs, spans.hint("merge"), ["key"], "left")
    return joined.withColumn("removed", coalesce("removed", array()))


def _hash_line_windows(docs: DataFrame, size: int) -> DataFrame:
    """Return each window's document ``key``, ``first`` and ``last`` line, and 128-bit hash."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(_WHITE_SPACE))
        hashed_line = struct(
            line_number.alias("number"), xxhash64(trimmed).alias("hash")
        )
        return when(trimmed != "", hashed_line)

    def build_sliding_windows(lines: Column) -> Column:
        window_count = greatest(F.size(lines) - size + 1, lit(0))
        return arrays_zip(
            *(F.slice(lines, offset + 1, window_count) for offset in range(size))
        )

    non_blank_lines = F.filter(
        transform(_split_lines(col("text")), hash_line), lambda line: line.isNotNull()
    )
    line_cols = [col("lines")[str(offset)] for offset in range(size)]
    hashes = [line_col["hash"] for line_col in line_cols]
    hash_halves = xxhash64(*hashes).alias("low"), xxhash64(lit(1), *hashes).alias(
        "high"
    )
    return (
        docs.select(document_key(), "text")
        .select(
            "key", explode(_let(non_blank_lines, build_sliding_windows)).alias("lines")
        )
        .select(
            "key",
            line_cols[0]["number"].alias("first"),
            line_cols[-1]["number"].alias("last"),
            struct(*hash_halves).alias("window"),
        )
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into spans. The windows must be sorted."""

    def has_gap(previous: Column, following: Column) -> Column:
        return coalesce(following.first > previous.last + 1, lit(True))

    span_starts = F.filter(
        windows, lambda window, i: has_gap(get(windows, i - 1), window)
    )
    span_ends = F.filter(
        windows, lambda window, i: has_gap(window, get(windows, i + 1))
    )
    return zip_with(
        span_starts,
        span_ends,
        lambda a, b: struct(a.first.alias("first"), b.last.alias("last")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def slice_around_spans(lines: Column) -> Column:
        starts = array_prepend(transform(spans, lambda span: span.last + 1), 0)
        ends = array_append(spans.first, F.size(lines))
        return zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )

    remaining_text = array_join(
        flatten(_let(_split_lines(text), slice_around_spans)), "\n"
    )
    return when(F.size(spans) > 0, remaining_text).otherwise(text)


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` references it for every element of an array."""
    return transform(array(value), body)[0]
