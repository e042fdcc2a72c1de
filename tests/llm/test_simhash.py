import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from shortfall.llm.queries import simhash_groups
from shortfall.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from shortfall.runtime import create_small_df
from tests.llm.support import (
    make_documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import settings, collect_sorted_tuples

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingle_hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in shingle_hashes) > len(shingle_hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_groups(fingerprints, max_distance):
    return reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
        ],
    )


def expected_groups(rows):
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    groups = brute_force_groups({fingerprint for _, fingerprint in doc_fingerprints}, 2)
    docs_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in doc_fingerprints
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in docs_with_id
                    if other_fingerprint in groups[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_sample_groups_match_brute_force(spark, medium_dir):
    groups = expected_groups(load_sample_texts(medium_dir).items())
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert collect_sorted_tuples(simhash_groups(spark, medium_dir)) == sorted(expected)


@pytest.mark.parametrize(
    ("distance", "max_block"), [(0, 1024), (2, 1024), (2, 3), (3, 20), (5, 3)]
)
def test_blocking_and_batching_preserve_connected_components(
    spark, distance, max_block
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(40):
        mutated = base = rng.getrandbits(64)
        for _ in range(12):
            mutated ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints |= {
                to_signed_int64(mutated),
                to_signed_int64(base ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)),
            }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        fingerprints_df = create_small_df(
            spark,
            [(fingerprint,) for fingerprint in fingerprints],
            "fingerprint bigint",
        )
        edges = collect_sorted_tuples(
            link_fingerprints(fingerprints_df, distance, max_block)
        )
    assert reference_components(fingerprints, edges) == brute_force_groups(
        fingerprints, distance
    )


def test_edge_case_rows_match_brute_force(spark):
    actual = collect_sorted_tuples(
        near_duplicate_groups(
            with_clashing_columns(make_documents(spark, make_edge_case_rows()))
        )
    )
    assert actual == sort_nulls_first(
        (doc_id, to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in expected_groups(make_edge_case_rows())
    )
    assert {(1, 0, 1), (2, 0, 1), (3, 0, 1)} <= set(actual)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text("copied", 3000)
    unrelated_text = generate_text("lone", 30)
    rows = [
        (9, text),
        (None, text),
        (4, text + " more"),
        (4, text + " more"),
        (5, text.replace(" ", "\n")),
    ]
    docs_df = with_clashing_columns(
        make_documents(
            spark,
            [*rows, (None, unrelated_text), (None, unrelated_text), (2, None), (1, "")],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (None, unrelated_text, "extra"),
        (1, "", "extra"),
        (4, text + " more", "extra"),
    ]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "key") == expected


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0
