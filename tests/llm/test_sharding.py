import zlib
from collections import Counter, defaultdict

import pytest

from shortfall.llm.queries import document_shards
from shortfall.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_tuples


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def assert_balanced(sizes_by_shard, n_shards, largest):
    shard_sizes = Counter()
    for shard, size in sizes_by_shard:
        shard_sizes[shard] += size
    mean_size = shard_sizes.total() / n_shards
    assert sorted(shard_sizes) == list(range(n_shards))
    assert all(
        abs(size - mean_size) <= max(0.02 * mean_size, largest)
        for size in shard_sizes.values()
    )


def test_sample_shards_are_balanced(spark, medium_dir):
    rows = collect_rows(document_shards(spark, medium_dir))
    texts = load_sample_texts(medium_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(expected)
    assert_contiguous_slots(rows)
    assert_balanced(
        [(row["shard"], row["size"]) for row in rows],
        8,
        max(row["size"] for row in rows),
    )


def test_splits_only_skewed_duplicate_groups_across_shards(spark):
    hot_text = generate_text("hot", 10)
    texts = [hot_text] * 3000 + [
        generate_text(seed // 2, 5 + seed // 2 % 11) for seed in range(4000)
    ]
    rows = collect_rows(assign_shards(make_documents(spark, texts), 5))
    assert_contiguous_slots(rows)
    assert_balanced(
        [(row["shard"], len(row["text"].encode()) + 1) for row in rows], 5, largest=0
    )
    shard_count_by_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in rows}
    )
    assert [text for text, n_shards in shard_count_by_text.items() if n_shards > 1] == [
        hot_text
    ]


def test_shard_assignment_is_independent_of_input_partitioning(spark):
    docs_df = make_documents(
        spark, [generate_text(seed, 3 + seed % 40) for seed in range(500)]
    )
    assert collect_sorted_tuples(assign_shards(docs_df, 3)) == collect_sorted_tuples(
        assign_shards(docs_df.repartition(7), 3)
    )


def test_parquet_round_trip_preserves_edge_case_rows_and_columns(spark, tmp_path):
    sharded_df = assign_shards(
        with_clashing_columns(make_documents(spark, make_edge_case_rows())), 4
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = collect_rows(spark.read.parquet(str(tmp_path / "shards")))
    assert sort_nulls_first(
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ) == sort_nulls_first(make_edge_case_rows())
    assert {(row["size"], row["range"], row["row"], row["a.b"]) for row in rows} == {
        ("extra",) * 4
    }
    assert_contiguous_slots(rows)
    (shard, slot), duplicate_position = sorted(
        (row["shard"], row["slot"]) for row in rows if row["doc_id"] == 6
    )
    assert duplicate_position == (shard, slot + 1)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 8).count() == 0


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(make_documents(spark, []), 0)
