import random
import struct
import zlib
from collections import Counter

import pytest

from shortfall.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_best_fit,
)
from shortfall.llm.queries import packed_pieces, tokenizer_path
from shortfall.runtime import create_small_df
from tests.llm.support import (
    make_documents,
    sort_nulls_first,
    make_edge_case_rows,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_tuples


def reference_best_fit_fills(lengths, capacity):
    """Return the sorted bin fill levels produced by best-fit decreasing bin packing."""
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def get_contiguous_bin_fills(placements):
    fills = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


def reference_chunks(doc_id, ids, capacity):
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    spans = [(max(end - capacity, 0), end) for end in ends]
    return [
        (
            doc_id,
            chunk_index,
            start,
            end - start,
            struct.pack(f"<{end - start}I", *ids[start:end]),
        )
        for chunk_index, (start, end) in enumerate(spans)
    ]


def test_packing_plan_matches_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([1, 2, 7, 16, 100])
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(rng.randint(1, 20))],
            k=rng.randrange(150),
        )
        placements = [
            (
                run.first_bin + i // run.per_bin,
                run.first_offset + i % run.per_bin * run.length,
                run.length,
            )
            for run in plan_best_fit(Counter(lengths), capacity)
            for i in range(run.end_rank - run.first_rank)
        ]
        assert get_contiguous_bin_fills(placements) == reference_best_fit_fills(
            lengths, capacity
        )


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_best_fit({length: 10**12 // length for length in range(1, 1025)}, 1024)
        )
        < 10_000
    )


def test_sample_packing_matches_reference(spark, small_dir, token_ids):
    texts = load_sample_texts(small_dir)
    chunks = [
        chunk
        for doc_id, text in texts.items()
        for chunk in reference_chunks(doc_id, [*token_ids(text), 2], 1024)
    ]
    rows = collect_sorted_tuples(packed_pieces(spark, small_dir))
    assert [row[:5] for row in rows] == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    assert get_contiguous_bin_fills(
        (*row[5:], row[3]) for row in rows
    ) == reference_best_fit_fills([chunk[3] for chunk in chunks], 1024)


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_rows_round_trip_through_sequences(spark, token_ids):
    rows = [
        *make_edge_case_rows(),
        *((20 + count, " a" * count, None) for count in (254, 255, 256, 511)),
    ]
    expected = [
        chunk
        for doc_id, text, _ in rows
        for chunk in reference_chunks(doc_id, [*token_ids(text), 9], 256)
    ]
    chunks_df = tokenize_into_pieces(
        with_clashing_columns(make_documents(spark, rows)), tokenizer_path(), 256, 9
    )
    packed_df = pack_pieces(with_clashing_columns(chunks_df), 256)
    assert collect_sorted_tuples(
        packed_df, *chunks_df.columns, "rank"
    ) == sort_nulls_first((*chunk, "extra") for chunk in expected)

    unpacked = []
    for sequence in collect_rows(assemble_sequences(packed_df)):
        assert len(sequence["ids"]) == 4 * sum(sequence["lengths"]) <= 4 * 256
        for doc_id, length in zip(
            sequence["doc_ids"], sequence["lengths"], strict=True
        ):
            unpacked.append((doc_id, sequence["ids"][: 4 * length]))
            sequence["ids"] = sequence["ids"][4 * length :]
    assert sort_nulls_first(unpacked) == sort_nulls_first(
        (chunk[0], chunk[4]) for chunk in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents(spark, []), tokenizer_path(), 8, 2), 8
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            create_small_df(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            8,
        )
