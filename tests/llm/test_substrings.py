import hashlib
import random

import pytest

from shortfall.llm.queries import repeated_passages
from shortfall.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.support import (
    make_documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
    split_words,
)
from tests.support import get_physical_plan, settings, collect_sorted_tuples


def brute_force_substring_dedup(texts: dict, window=20):
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        clean_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), clean_text))
    return results


@pytest.mark.parametrize("period", [*range(1, 22), 31, 32, 43, 100, 997])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 2


def test_sample_documents_are_shuffled_once_and_match_brute_force(spark, medium_dir):
    rows = brute_force_substring_dedup(load_sample_texts(medium_dir))
    expected = [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in rows]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = repeated_passages(spark, medium_dir)
        assert sorted(map(tuple, result_df.collect())) == expected
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("Scan parquet") == 2
    ), "one scan for the rows with an id, and one for those without"


def test_detects_duplicate_window_at_every_offset_pair(spark):
    texts = {}
    for case in range(13 * 13):
        for copy_index, offset in enumerate(divmod(case, 13)):
            texts[2 * case + copy_index] = (
                f"{generate_text(f'{case} {copy_index}', offset)} {generate_text(case, 20)}"
            )
    removed_counts = collect_sorted_tuples(
        remove_repeated_passages(make_documents(spark, texts.items())),
        "doc_id",
        "n_removed",
    )
    assert removed_counts == [(doc_id, doc_id % 2 * 20) for doc_id in texts]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("window", "anchor"), [(20, 8), (9, 3), (7, 7), (1, 1), (50, 8)]
)
def test_removes_overlapping_duplicates_across_batches(spark, window, anchor):
    rng = random.Random(window)
    phrases = [
        " ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(12)
    ] + ["a " * 70]
    doc_ids = rng.sample(range(-500, 500), 150)
    texts = {
        doc_id: "\n ".join(rng.choices(phrases, k=rng.randrange(5)))
        for doc_id in doc_ids
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = collect_sorted_tuples(
            remove_repeated_passages(
                make_documents(spark, texts.items()), window, anchor
            )
        )
    assert actual == brute_force_substring_dedup(texts, window)


def test_edge_case_rows_match_brute_force(spark):
    duplicate_text_rows = [
        (None, generate_text("twice", 40), None),
        (9, generate_text("no id", 40), None),
        (10, generate_text("long", 50_000), None),
    ]
    rows = make_edge_case_rows() + duplicate_text_rows
    texts_by_id = {
        doc_id: text for doc_id, text, _ in sort_nulls_first(rows) if doc_id is not None
    }
    expected_null_id_rows = [
        (None, 40, 0, text) for doc_id, text, _ in rows if doc_id is None
    ]
    actual = collect_sorted_tuples(
        remove_repeated_passages(with_clashing_columns(make_documents(spark, rows)))
    )
    assert actual == sort_nulls_first(
        brute_force_substring_dedup(texts_by_id) + expected_null_id_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0
