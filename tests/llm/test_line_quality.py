import random
import re
from collections import Counter

import pytest

from shortfall.llm.line_quality import LineThresholds, assess_quality, filter_by_quality
from shortfall.llm.queries import quality_verdicts
from tests.llm.support import (
    make_documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_sample_metrics_match_reference_without_shuffling_text(spark, medium_dir):
    verdicts_df = quality_verdicts(spark, medium_dir)
    rows = collect_sorted_tuples(verdicts_df, "doc_id", *METRICS, "kept")
    expected = sorted(
        (doc_id, *reference_metrics(text))
        for doc_id, text in load_sample_texts(medium_dir).items()
    )
    assert [row[:-1] for row in rows] == expected
    outcome_counts = Counter(row[-2:] for row in rows)
    assert (
        outcome_counts[True, True] == 0
        and outcome_counts[False, True] > 50 * outcome_counts[False, False]
    )
    plan = get_physical_plan(verdicts_df)
    assert not re.findall(r"Exchange\nInput .*\btext#", plan) and not re.findall(
        r"text, text#\d+.* AS row", plan
    )


def test_metrics_match_reference_for_repetitive_and_edge_case_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#|é\t", " \n"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    rows = [
        *make_edge_case_rows(),
        *((100 + i, text, "web") for i, text in enumerate(texts)),
    ]
    assessed_df = assess_quality(with_clashing_columns(make_documents(spark, rows)))
    assert collect_sorted_tuples(
        assessed_df, "row.doc_id", *METRICS
    ) == sort_nulls_first((row[0], *reference_metrics(row[1])) for row in rows)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_removes_boilerplate_lines_per_host(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("shortfall.llm.frames.MAX_BROADCAST_ROWS", broadcast_rows)
    footers = [
        f"Page {page} of our  site\r" if page % 2 else f" PAGE {page}\tof our site"
        for page in range(8, 13)
    ]
    shop_rows = [
        (doc_id, f"{footer}\n{generate_text(doc_id, 20)}\n\n{footer}", "shop")
        for doc_id, footer in enumerate(footers)
    ]
    other_rows = [
        (10, f"{generate_text(10, 8)}\n{footers[0]}", "shop"),
        (11, f"{generate_text(11, 20)}\n{footers[0]}", "blog"),
        (12, f"{generate_text(12, 20)}\n{footers[0]}", None),
        (13, shop_rows[0][1], "mirror"),
    ]
    assessed_df = assess_quality(make_documents(spark, shop_rows + other_rows))
    actual = collect_sorted_tuples(
        assessed_df, "row.doc_id", "n_removed_lines", "n_removed_words", "clean_text"
    )
    assert actual[:5] == [
        (doc_id, 2, 10, f"{generate_text(doc_id, 20)}\n") for doc_id in range(5)
    ]
    assert actual[5:8] == [
        (10, 1, 5, generate_text(10, 8)),
        (11, 0, 0, other_rows[1][1]),
        (12, 0, 0, other_rows[2][1]),
    ]
    assert actual[8] == (13, *actual[0][1:])


def test_drops_mostly_boilerplate_documents_and_keeps_exact_duplicates(spark):
    boilerplate = generate_text("notice", 50)
    pages = [
        (length, f"{boilerplate}\n{generate_text(length, length)}")
        for length in (0, 9, 21, 22, 100, 200)
    ]
    duplicates = [(1000 + i, generate_text("copied", 30)) for i in range(40)]
    docs_df = make_documents(spark, pages + duplicates).selectExpr("*", "0L AS n_chars")
    expected = [
        (22, generate_text(22, 22)),
        (100, generate_text(100, 100)),
        (200, generate_text(200, 200)),
        *duplicates,
    ]
    assert collect_sorted_tuples(
        filter_by_quality(docs_df), "doc_id", "text", "n_chars"
    ) == [(*row, len(row[1])) for row in expected]
    assert filter_by_quality(docs_df, LineThresholds(max_share=0.9)).count() == len(
        pages + duplicates
    )
    assert filter_by_quality(docs_df, LineThresholds(max_documents=6)).count() == len(
        pages + duplicates
    )


def test_filter_preserves_columns_for_edge_case_rows(spark):
    docs_df = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(
        filtered_df, "doc_id", "text", "source"
    ) == sort_nulls_first(make_edge_case_rows()[4:])


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(assess_quality(make_documents(spark, []))) == []
