import os
import random
from itertools import pairwise

import pytest

from shortfall.llm.byte_bpe import ByteBpe
from shortfall.llm.queries import document_token_counts, tokenizer_path
from shortfall.llm.token_counts import count_tokens
from tests.llm.support import (
    make_documents,
    sort_nulls_first,
    make_edge_case_rows,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples

WHITESPACE = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r\n",
    "\xa0",
    "\x85",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
CONTROL_CHARS = ["\N{MONGOLIAN VOWEL SEPARATOR}", "\x1c", "\x00", "\x7f"]
FRAGMENTS = [
    *"the It é à 漢字 😀 7 2024 's 'll ' r e . ... _ |> <|endoftext|>".split(),
    *WHITESPACE,
    *CONTROL_CHARS,
]


def generate_edge_case_texts(count, length):
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(length))) for _ in range(count)
    ]


def test_splitting_at_stable_boundaries_preserves_token_ids(
    spark, token_ids, monkeypatch
):
    monkeypatch.setattr("shortfall.llm.byte_bpe.MAX_REMEMBERED_BYTES", 1000)
    tokenizer = ByteBpe(spark, tokenizer_path())
    for texts in (
        generate_edge_case_texts(8000, 25),
        [""],
        generate_edge_case_texts(100, 25),
    ):
        encoding = tokenizer.encode([text.encode() for text in texts])
        actual = [
            encoding.ids[start:end].tolist()
            for start, end in pairwise(encoding.token_edges())
        ]
        assert actual == [token_ids(text) for text in texts]


def test_sample_documents(spark, small_dir, token_ids):
    counts = [
        (doc_id, len(text.encode()), len(token_ids(text)))
        for doc_id, text in load_sample_texts(small_dir).items()
    ]
    assert collect_sorted_tuples(document_token_counts(spark, small_dir)) == sorted(
        (*row, row[2] > 1024) for row in counts
    )


@pytest.mark.parametrize(("chunk_bytes", "overlap"), [(1, 2), (7, 2), (64, 16)])
def test_token_counts_are_independent_of_chunk_size_and_overlap(
    spark, token_ids, chunk_bytes, overlap
):
    texts = [
        *generate_edge_case_texts(150, 80),
        "a" * 900,
        "head " + "漢字" * 150 + " tail",
        " " * 700 + "x",
        "x" + "\n" * 700,
    ]
    counts_df = count_tokens(
        make_documents(spark, texts), tokenizer_path(), chunk_bytes, overlap
    )
    actual = collect_sorted_tuples(counts_df, "doc_id", "n_tokens")
    assert actual == [
        (doc_id, len(token_ids(text))) for doc_id, text in enumerate(texts)
    ]


def test_edge_case_rows(spark, token_ids):
    rows = [
        *make_edge_case_rows(),
        make_edge_case_rows()[4],
        (None, *make_edge_case_rows()[4][1:]),
    ]
    actual = collect_sorted_tuples(
        count_tokens(
            with_clashing_columns(make_documents(spark, rows)), tokenizer_path()
        )
    )
    assert actual == sort_nulls_first(
        (doc_id, len((text or "").encode()), len(token_ids(text)))
        for doc_id, text, _ in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_documents(spark, []), tokenizer_path()).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
