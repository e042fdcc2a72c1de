"""Helpers that build small test corpora for the corpus operators. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from shortfall.runtime import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = """
    row key id size range task first shard slot hash text_hash fingerprint component copy count line lines words shapes
    tokens start width length piece ids salt rank offset sequence_id kept metrics n_words n_bytes secrets toxic score
    bag vote digest anchors kind place position json name
""".split()


def make_documents(spark, rows):
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples, or from texts with their index as ID."""
    rows_with_ids = (
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    )
    return create_small_df(
        spark, ((*row, "web")[:3] for row in rows_with_ids), DOCUMENT_SCHEMA
    )


def with_clashing_columns(df):
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CLASHING_NAMES, "a.b"]
            if name not in df.columns
        }
    )


def load_sample_texts(data_dir) -> dict[int, str]:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def split_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words: int) -> str:
    """Generate random lowercase words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyzéß", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, unusual whitespace, null IDs, and duplicate IDs and rows."""
    return [
        (1, None, None),
        (2, "", "web"),
        (3, " \t\r\n\x0b\x0c", "web"),
        (4, "Ünï cödé 😀 one\x1ctwo\x00 İ\r\nthree", None),
        (5, generate_text("long", 60_000), "web"),
        (6, generate_text("twice", 40), "web"),
        (6, generate_text("twice", 40), "web"),
        (7, generate_text("first of one id", 40), "web"),
        (7, generate_text("second of one id", 40), "web"),
        (None, generate_text("no id", 40), "web"),
        (-(2**63), generate_text("lowest id", 40), "web"),
    ]


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
