import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from shortfall.llm.block_max import BlockMaxIndex, SparseVector
from shortfall.llm.queries import toxicity_scores
from shortfall.llm.toxicity import NeighbourSettings, score_toxicity
from shortfall.runtime import create_small_df
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_tuples


def make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def generate_labelled_texts(count):
    """Generate synthetic (text, label) pairs where every fourth text contains an insult."""
    rng = random.Random(count)
    common_words = generate_text("common", 60).split()
    insults = [
        [rng.choice(["Nitwit!", "dunce", "oaf"])] if i % 4 == 0 else []
        for i in range(count)
    ]
    return [
        (" ".join(rng.choices(common_words, k=25) + insult), len(insult))
        for insult in insults
    ]


@pytest.mark.parametrize("block_size", [1, 8, 64, 1000])
def test_index_matches_brute_force_search(block_size):
    rng = np.random.default_rng(block_size)
    dense = rng.integers(1, 4, (400, 30)) * (rng.random((400, 30)) < 0.12) / 3
    sparse = [SparseVector(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(sparse[:300], 30, block_size)
    for row, query in zip(dense[250:], sparse[250:], strict=True):
        dot_products = (dense[:300] @ row).round(12)
        expected = [
            i for i in np.argsort(-dot_products, kind="stable")[:7] if dot_products[i]
        ]
        positions, scores = index.nearest(query, 7)
        assert (
            positions.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        [SparseVector(np.array([0]), np.array([1.0 + i])) for i in range(6400)], 1
    )
    scored_segments, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda segments, factors: scored_segments.extend(segments)
        or original_score(segments, factors),
    )
    assert index.nearest(SparseVector(np.array([0]), np.array([1.0])), 3)[
        0
    ].tolist() == [6399, 6398, 6397]
    assert len(scored_segments) == 2


def test_evidence_uses_exact_cosine_similarity_with_corpus_wide_idf(spark):
    corpus = generate_labelled_texts(120)
    term_counts = [Counter(text.lower().replace("!", "").split()) for text, _ in corpus]
    doc_freq = Counter(term for counts in term_counts for term in counts)
    idf = {term: 1 + math.log(121 / (1 + count)) for term, count in doc_freq.items()}
    vectors = np.array(
        [
            [1 + math.log(counts[term]) if counts[term] else 0 for term in idf]
            for counts in term_counts
        ]
    )
    vectors *= list(idf.values())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    labels_df = make_labels(
        spark, [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(corpus[:80])]
    )
    docs_df = make_documents(spark, [text for text, _ in corpus])
    for row in collect_rows(
        score_toxicity(
            docs_df, labels_df, NeighbourSettings(neighbours=5, min_terms=len(doc_freq))
        )
    ):
        similarities = vectors[:80] @ vectors[row["doc_id"]]
        nearest_ids = np.argsort(-similarities)[:5]
        assert [
            (neighbour["doc_id"], neighbour["toxic"]) for neighbour in row["evidence"]
        ] == [(i, corpus[i][1]) for i in nearest_ids]
        assert [
            neighbour["similarity"] for neighbour in row["evidence"]
        ] == pytest.approx(similarities[nearest_ids])


def test_held_out_documents_are_classified_and_calibrated(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{large_dir}/labels.parquet").to_pylist()
    }
    rows = [
        row
        for row in collect_rows(toxicity_scores(spark, large_dir))
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    confusion_matrix = Counter(
        (true_labels[row["doc_id"]], row["predicted"]) for row in rows
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert (
        np.mean([(row["score"] - true_labels[row["doc_id"]]) ** 2 for row in rows])
        < 0.02
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    baseline = collect_sorted_tuples(toxicity_scores(spark, small_dir))
    spark.read.parquet(f"{small_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    flipped_labels_df = spark.read.parquet(f"{small_dir}/labels.parquet").selectExpr(
        "doc_id", flip_label_expr
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_tuples(toxicity_scores(spark, str(tmp_path))) == baseline


def test_edge_case_rows_and_labels(spark):
    corpus = generate_labelled_texts(200)
    rows = [(100 + i, text, "web") for i, (text, _) in enumerate(corpus)]
    rows += [*make_edge_case_rows(), (50, f"{generate_text('long', 60_000)} OAF", None)]
    rows += [(51, corpus[0][0], None), (None, corpus[0][0], None)]
    label_rows = [(100 + i, toxic) for i, (_, toxic) in enumerate(corpus)]
    label_rows += [
        (100, 0),
        (101, 0),
        (None, 1),
        (102, None),
        (999, 1),
        (1, 0),
        (6, 0),
        (7, 0),
    ]
    settings = NeighbourSettings(min_terms=0, max_examples=150)
    docs_df = with_clashing_columns(make_documents(spark, rows))
    labels_df = with_clashing_columns(make_labels(spark, label_rows))
    scored_rows = collect_rows(score_toxicity(docs_df, labels_df, settings))
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        row[0] for row in rows
    )
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert [scores[doc_id] for doc_id in (1, 2, 3, 4, 5, 50, 51, 100)] == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_empty_tables_and_single_class_labels(spark):
    docs_df = make_documents(spark, ["one text", None])
    assert (
        collect_rows(
            score_toxicity(make_documents(spark, []), make_labels(spark, [(0, 1)]))
        )
        == []
    )
    assert collect_sorted_tuples(score_toxicity(docs_df, make_labels(spark, []))) == [
        (0, 0, []),
        (1, 0, []),
    ]
    assert collect_sorted_tuples(
        score_toxicity(docs_df, make_labels(spark, [(0, 1)])), "score"
    ) == [(1,), (1,)]
