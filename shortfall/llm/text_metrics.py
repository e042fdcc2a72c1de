"""Column expressions for per-document word, symbol and repetition metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shortfall.llm.frames import index_range, let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def text_metrics(text: Column) -> Column:
    """Return a struct of metrics computed over the full text, which must not be null.

    - ``n_words``, ``word_chars``: the word count and the total word length in code points
    - ``n_symbols``: characters typical of markup and tables
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence
    - ``base_failed``: whether the text has fewer than 10 words or more than 20% repeated words
    """

    def build_metrics(words: Column, n_repeat_words: Column) -> Column:
        n_words = size(words).cast("bigint")
        return struct(
            n_words.alias("n_words"),
            length(concat_ws("", words)).cast("bigint").alias("word_chars"),
            regexp_count(text, lit(SYMBOL)).cast("bigint").alias("n_symbols"),
            let(
                F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
                _count_duplicates,
            ).alias("n_dup_lines"),
            n_repeat_words.alias("n_repeat_words"),
            (
                (n_words < MIN_WORDS)
                | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
            ).alias("base_failed"),
        )

    return let(
        regexp_extract_all(text, lit(WORD), 0),
        lambda words: let(
            _count_repeated_words(words),
            lambda n_repeat_words: build_metrics(words, n_repeat_words),
        ),
    )


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return (size(items) - size(array_distinct(items))).cast("bigint")


def _count_repeated_words(words: Column) -> Column:
    all_windows = transform(
        index_range(size(words) - REPEAT_WINDOW + 1),
        lambda start: concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)),
    )
    # Most texts have no repeated windows, so check with a hash set first to avoid the sort.
    return let(
        all_windows,
        lambda windows: when(
            _count_duplicates(windows) > 0,
            let(_repeated_starts(windows), _count_covered_words),
        ).otherwise(0),
    )


def _repeated_starts(windows: Column) -> Column:
    """Return the sorted start positions of windows that occur more than once."""

    def keep_adjacent_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: item.words.isin(
                get(items, i - 1).words, get(items, i + 1).words
            ),
        )

    indexed_windows = transform(
        windows, lambda words, start: struct(words.alias("words"), start.alias("start"))
    )
    return sort_array(
        let(sort_array(indexed_windows), keep_adjacent_duplicates)["start"]
    )


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(
        increments, lit(0).cast("bigint"), lambda acc, n_words: acc + n_words
    )
