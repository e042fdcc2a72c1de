"""Boilerplate removal and quality filtering based on each line's document frequency per host."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from shortfall.llm.frames import (
    broadcast_if_small,
    index_range,
    let,
    text_or_empty,
    hash128,
    with_text,
)
from shortfall.llm.text_metrics import MIN_WORDS, text_metrics
from shortfall.operators.columns import with_costly_columns
from shortfall.operators.joins import lookup
from shortfall.runtime import materialize


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing boilerplate lines and dropping documents with too little text remaining.

    A line is removed if it appears in more than ``max_documents`` and more than ``max_share`` of a host's
    documents. A document is dropped if under ``min_words`` or under ``min_kept_share`` of its words remain.
    """

    max_documents: int = 5
    max_share: float = 0.02
    min_words: int = MIN_WORDS
    min_kept_share: float = 0.3


def assess_quality(
    docs: DataFrame, limits: LineThresholds = LineThresholds(), host: str = "source"
) -> DataFrame:
    """Assess each row's quality and remove the lines that are frequent on its ``host``.

    Returns the non-text columns as ``row``, the ``text_metrics`` fields, ``n_removed_lines``,
    ``n_removed_words``, ``clean_text``, and ``kept``, which is false if the base rules fail or too
    little text remains. Lines are compared after normalizing case, whitespace and numbers.

    Rows with identical text count as one document per host, and all have the same lines removed: those
    frequent on any of their hosts. Exact duplicates therefore stay identical for later deduplication.
    Null text has no words and is not kept. Blank lines are preserved. Null hosts are grouped as a
    single host. Texts are never truncated. No other column is read or modified.
    """
    # Keep the text outside the row struct so Spark can prune it from the join when only metrics are selected.
    other_columns = struct("*").withField("text", lit(None).cast("string"))
    keyed_docs = docs.select(
        other_columns.alias("row"), "text", hash128(text_or_empty()).alias("text_hash")
    )
    with_metrics = with_costly_columns(
        keyed_docs, {"metrics": text_metrics(text_or_empty())}
    )
    joined = lookup(
        with_metrics, _find_boilerplate(docs, limits, host), ["text_hash"]
    ).select(
        "row",
        "text",
        "metrics.*",
        coalesce("line_numbers", array()).alias("line_numbers"),
        coalesce("n_removed_words", lit(0)).alias("n_removed_words"),
    )
    remaining_words = col("n_words") - col("n_removed_words")
    is_too_short = (remaining_words < limits.min_words) | (
        remaining_words < limits.min_kept_share * col("n_words")
    )
    return joined.withColumns(
        {
            "n_removed_lines": size("line_numbers").cast("bigint"),
            "clean_text": _remove_lines(col("text"), col("line_numbers")),
            "kept": ~col("base_failed") & ~is_too_short,
        }
    ).drop("text", "line_numbers")


def filter_by_quality(
    docs: DataFrame, limits: LineThresholds = LineThresholds(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with cleaned text and all original columns."""
    valid_docs = assess_quality(docs, limits, host).where("kept")
    cleaned = valid_docs.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")
    return with_text(cleaned, col("text"))


def _find_boilerplate(docs: DataFrame, limits: LineThresholds, host: str) -> DataFrame:
    """Return the ``line_numbers`` and total word count of the boilerplate lines in each text that has any."""
    normalized = docs.select(
        xxhash64(host).alias("host"),
        hash128(text_or_empty()).alias("text_hash"),
        _normalized_lines().alias("lines"),
    )
    hashed = normalized.select(
        "host",
        "text_hash",
        transform("lines", lambda line: when(line != "", xxhash64("host", line))).alias(
            "line"
        ),
        transform("lines", _word_count).alias("words"),
    )
    pages = materialize(hashed.distinct())
    lines = pages.select("text_hash", posexplode(arrays_zip("line", "words"))).select(
        "text_hash", "pos", "col.*"
    )
    boilerplate = lookup(
        lines,
        broadcast_if_small(_find_frequent_lines(pages, limits)),
        ["line"],
        "left_semi",
    )
    per_text = boilerplate.groupBy("text_hash").agg(
        collect_set(struct("pos", "words")).alias("lines")
    )
    word_count = aggregate("lines.words", lit(0).cast("bigint"), lambda acc, x: acc + x)
    return per_text.select(
        "text_hash",
        col("lines.pos").alias("line_numbers"),
        word_count.alias("n_removed_words"),
    )


def _find_frequent_lines(pages: DataFrame, limits: LineThresholds) -> DataFrame:
    lines = pages.select("host", explode(array_distinct("line")).alias("line")).dropna()
    repeated = (
        lines.groupBy("host", "line").count().where(col("count") > limits.max_documents)
    )
    with_page_counts = lookup(
        repeated,
        pages.groupBy("host").agg(count("*").alias("pages")),
        ["host"],
        "inner",
    )
    return with_page_counts.where(
        col("count") > limits.max_share * col("pages")
    ).select("line")


def _normalized_lines() -> Column:
    normalized = regexp_replace(
        lower(text_or_empty()), r"[\t\x0B\f\r][ \t\x0B\f\r]*| [ \t\x0B\f\r]+", " "
    )
    return transform(
        split(regexp_replace(normalized, "[0-9]+", "0"), "\n"), lambda line: trim(line)
    )


def _word_count(normal_line: Column) -> Column:
    return octet_length(normal_line) - octet_length(replace(normal_line, lit(" "))) + 1


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(index_range(size(lines)), line_numbers)
        return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

    return when(
        size(line_numbers) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
