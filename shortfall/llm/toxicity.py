"""Toxicity scoring with a weighted k-nearest-neighbours classifier using TF-IDF cosine similarity."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_digest

from shortfall.llm.batches import Words, map_texts, iter_text_batches
from shortfall.llm.block_max import BlockMaxIndex, SparseVector
from shortfall.operators.ranking import get_top_n_per_group
from shortfall.runtime import materialize

# A neighbour's weight is similarity / (distance + DISTANCE_FLOOR), which bounds the weight of an identical text.
DISTANCE_FLOOR = 0.1

_TERM = re.compile(r"\w+")
_SKETCH_WORDS = 5
_NEIGHBOUR = pa.struct(
    {"doc_id": pa.int64(), "toxic": pa.int32(), "similarity": pa.float64()}
)
_VOTES = pa.schema(
    {"doc_id": pa.int64(), "vote": pa.float64(), "evidence": pa.list_(_NEIGHBOUR)}
)
_TERM_COUNTS = pa.schema(
    {"term": pa.string(), "examples": pa.int64(), "toxic": pa.int64()}
)


@dataclass(frozen=True)
class NeighbourSettings:
    """Settings for the k-NN classifier, where ``neighbours`` is k.

    Training uses at most ``max_examples`` labelled rows, sampled by hash. The vocabulary holds the
    terms most associated with the label by the G-test: those scoring at least ``min_association``,
    clamped to between ``min_terms`` and ``max_terms`` terms. Without this feature selection,
    neighbours would match on topic rather than toxicity. The index sent to each task therefore has
    at most ``max_examples * max_terms`` entries.
    """

    neighbours: int = 15
    max_examples: int = 20_000
    min_association: float = 20.0
    min_terms: int = 10
    max_terms: int = 1_000


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``evidence`` (its neighbours, nearest first).

    ``labels`` has ``doc_id`` and ``toxic``. Term frequencies use the full text, document frequencies
    use the full corpus, and the neighbour search is exact. Votes are calibrated to probabilities by
    isotonic regression on the examples' leave-one-out votes. A row's score depends only on its
    text, and ties between examples are broken by their texts.

    A text with no vocabulary terms, such as a null or empty one, has no evidence and is scored at the
    toxic rate of examples that received no toxic votes. With no examples, all scores are 0. Null
    labels and labels with no matching document are ignored, and an ID is toxic if any of its labels
    is. Each input row produces one output row, even if its ID is null or duplicated. Other columns
    are ignored.
    """
    examples = materialize(_sample_examples(docs, labels, settings.max_examples))
    vocabulary = _select_vocabulary(examples, settings)
    bag = map_texts(
        "text",
        partial(_to_bags_of_words, vocabulary),
        "struct<terms: array<int>, counts: array<int>>",
    ).alias("bag")
    corpus = materialize(docs.select(col("doc_id").cast("bigint"), bag))
    training = materialize(examples.select("doc_id", "toxic", "text_hash", bag))
    knn_index = _NeighbourIndex(
        training.toArrow(),
        _inverse_frequencies(corpus, len(vocabulary)),
        settings.neighbours,
    )

    votes = corpus.mapInArrow(knn_index.vote, from_arrow_schema(_VOTES))
    if training.isEmpty():
        return votes.withColumnRenamed("vote", "score")
    leave_one_out_votes = training.mapInArrow(
        knn_index.vote_on_each_other, "toxic int, vote double"
    )
    toxic_rates = leave_one_out_votes.groupBy("vote").agg(
        avg("toxic").alias("label"), count("*").alias("weight")
    )
    calibrator = IsotonicRegression(
        featuresCol="vote", weightCol="weight", predictionCol="score"
    )
    calibration_model = calibrator.fit(materialize(toxic_rates))
    return calibration_model.transform(votes).select("doc_id", "score", "evidence")


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled texts and deduplicate them within each label by minimum shingle hash.

    Exact duplicates and most near-duplicates share this hash.
    """
    binary_labels = labels.select(
        col("doc_id").cast("bigint"),
        (col("toxic").cast("int") > 0).cast("int").alias("toxic"),
    )
    doc_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sampled = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    texts = docs.select(col("doc_id").cast("bigint"), "text").join(
        broadcast(sampled), "doc_id"
    )
    minhash = map_texts("text", _min_shingle_hashes, "binary")
    hashed = texts.withColumns({"sketch": minhash, "text_hash": xxhash64("text")})
    return get_top_n_per_group(
        hashed, ["sketch", "toxic"], ["text_hash", "doc_id"], 1, "copy"
    )


def _min_shingle_hashes(texts: list[bytes]) -> list[bytes]:
    return [
        min(map(xxh3_64_digest, Words(text).shingles(_SKETCH_WORDS)), default=b"")
        for text in texts
    ]


def _select_vocabulary(
    examples: DataFrame, settings: NeighbourSettings
) -> dict[str, int]:
    """Select terms by G-test and index them in descending order of association with the label."""
    n_examples, n_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    partial_counts = examples.select("toxic", "text").mapInArrow(
        _count_terms, from_arrow_schema(_TERM_COUNTS)
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic")
    )

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    alt_log_likelihood = log_likelihood(counts.toxic, counts.examples) + log_likelihood(
        n_toxic - counts.toxic, n_examples - counts.examples
    )
    term_scores = counts.select(
        "term",
        (
            2 * (alt_log_likelihood - log_likelihood(lit(n_toxic), lit(n_examples)))
        ).alias("association"),
    )
    ranked = term_scores.orderBy(desc("association"), xxhash64("term")).take(
        settings.max_terms
    )
    return {
        term: rank
        for rank, (term, association) in enumerate(ranked)
        if rank < settings.min_terms or association >= settings.min_association
    }


def _tokenize(text: bytes) -> list[str]:
    return _TERM.findall(text.decode(errors="replace").lower())


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches):
        doc_counts, toxic_counts = Counter(), Counter()
        for text, is_toxic in zip(texts, batch["toxic"].to_pylist()):
            doc_counts.update(terms := set(_tokenize(text)))
            toxic_counts.update(terms if is_toxic else ())
        columns = [
            list(doc_counts),
            list(doc_counts.values()),
            [toxic_counts.get(term, 0) for term in doc_counts],
        ]
        yield pa.record_batch(columns, _TERM_COUNTS)


def _to_bags_of_words(
    vocabulary: dict[str, int], texts: list[bytes]
) -> list[tuple[list[int], list[int]]]:
    bags = (
        Counter(
            sorted(
                map(vocabulary.get, filter(vocabulary.__contains__, _tokenize(text)))
            )
        )
        for text in texts
    )
    return [(list(bag), list(bag.values())) for bag in bags]


def _inverse_frequencies(corpus: DataFrame, n_terms: int) -> np.ndarray:
    frequencies = dict(
        corpus.select(explode("bag.terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    return 1 + np.log(
        (1 + corpus.count())
        / np.array([1 + frequencies.get(term, 0) for term in range(n_terms)])
    )


class _NeighbourIndex:
    """Nearest-neighbour index over the TF-IDF vectors of the labelled examples."""

    def __init__(
        self, examples: pa.Table, inverse_frequencies: np.ndarray, neighbours: int
    ):
        self._inverse_frequencies = inverse_frequencies
        self._neighbours = neighbours
        vectors = self._vectors(examples["bag"].to_pylist())
        # Cluster examples into blocks by highest-weighted term to keep the other blocks' upper bounds low.
        top_terms = [
            vector.terms[vector.weights.argmax()] if len(vector.terms) else -1
            for vector in vectors
        ]
        order = np.lexsort(
            (examples["toxic"].to_numpy(), examples["text_hash"].to_numpy(), top_terms)
        )
        self._ids = examples["doc_id"].to_numpy()[order]
        self._labels = examples["toxic"].to_numpy()[order]
        self._index = BlockMaxIndex(
            [vectors[position] for position in order], len(inverse_frequencies)
        )

    def vote(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's weighted vote, with its nearest neighbours as evidence."""
        for batch in batches:
            matches = [
                self._index.nearest(query, self._neighbours)
                for query in self._vectors(batch["bag"].to_pylist())
            ]
            votes = [self._toxic_share(*neighbours) for neighbours in matches]
            evidence = [
                list(zip(self._ids[idx], self._labels[idx], similarities))
                for idx, similarities in matches
            ]
            yield pa.record_batch([batch["doc_id"], votes, evidence], _VOTES)

    def vote_on_each_other(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each example's label and leave-one-out vote."""
        for batch in batches:
            votes = []
            for doc_id, query in zip(
                batch["doc_id"].to_pylist(), self._vectors(batch["bag"].to_pylist())
            ):
                positions, similarities = self._index.nearest(
                    query, self._neighbours + 1
                )
                others = np.flatnonzero(self._ids[positions] != doc_id)[
                    : self._neighbours
                ]
                votes.append(self._toxic_share(positions[others], similarities[others]))
            yield pa.record_batch(
                {"toxic": batch["toxic"], "vote": pa.array(votes, pa.float64())}
            )

    def _vectors(self, bags: Sequence[dict]) -> list[SparseVector]:
        vectors = []
        for bag in bags:
            terms = np.array(bag["terms"], np.int64)
            weights = (1 + np.log(bag["counts"])) * self._inverse_frequencies[terms]
            vectors.append(SparseVector(terms, weights / np.sqrt(weights @ weights)))
        return vectors

    def _toxic_share(self, positions: np.ndarray, similarities: np.ndarray) -> float:
        # Smooth with a non-toxic pseudo-count of 1 so that a few distant neighbours cannot dominate the vote.
        weights = similarities / (1 - similarities + DISTANCE_FLOOR)
        return weights @ self._labels[positions] / (1 + weights.sum())
