"""In-memory reference risk model, fitted with Newton's method to validate the Spark jobs independently."""

import hashlib
from dataclasses import dataclass

import numpy as np

NUMERIC_FEATURES = [
    "prior_shortage_count",
    "prior_discontinuation_count",
    "prior_tier3_count",
    "manufacturer_count",
    "days_since_last_shortage",
    "resolved_rate",
]


@dataclass
class ReferenceModel:
    terms: list[str]
    means: np.ndarray
    deviations: np.ndarray
    intercept: float
    coefficients: np.ndarray

    def scores(self, rows) -> np.ndarray:
        scaled = (
            _build_feature_matrix(rows, self.terms) - self.means
        ) / self.deviations
        return _sigmoid(self.intercept + (scaled * self.coefficients).sum(axis=1))


def fit(rows, inverse_penalty=1.0, without=None) -> ReferenceModel:
    terms = [name for name in NUMERIC_FEATURES if name != without]
    if without != "class":
        terms += sorted({"class_" + row["class_bucket"] for row in rows})
    features = _build_feature_matrix(rows, terms)
    y = extract_labels(rows)
    means = features.mean(axis=0)
    stddevs = np.where(np.ptp(features, axis=0) == 0, 1, features.std(axis=0))
    x = np.column_stack([np.ones(len(rows)), (features - means) / stddevs])
    weights = len(rows) / (2 * np.bincount(y)[y])
    penalty = np.diag([0] + [1 / inverse_penalty] * len(terms))

    def loss(params):
        return (
            weights @ np.logaddexp(0, (1 - 2 * y) * (x @ params))
            + params @ penalty @ params / 2
        )

    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = _sigmoid(x @ beta)
        step = np.linalg.solve(
            (x.T * weights * p * (1 - p)) @ x + penalty,
            x.T @ (weights * (p - y)) + penalty @ beta,
        )
        while loss(beta - step) > loss(beta) + 1e-9:
            step /= 2
        beta -= step
        if np.abs(step).max() < 1e-10:
            break
    return ReferenceModel(terms, means, stddevs, beta[0], beta[1:])


def extract_labels(rows) -> np.ndarray:
    return np.array([row["label"] for row in rows], dtype=int)


def has_both_labels(rows) -> bool:
    return len(set(extract_labels(rows))) == 2


def auc(scores, y) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    return float(
        np.mean(np.sign(np.subtract.outer(scores[y == 1], scores[y == 0])) + 1) / 2
    )


def bucket(row) -> int:
    return int(hashlib.md5(row["din"].encode()).hexdigest()[:8], 16) % 100


def split_train_test(rows):
    return [row for row in rows if bucket(row) >= 20], [
        row for row in rows if bucket(row) < 20
    ]


def _build_feature_matrix(rows, terms) -> np.ndarray:
    def get_feature_value(row, term):
        return (
            (row[term] or 0)
            if term in NUMERIC_FEATURES
            else term == "class_" + row["class_bucket"]
        )

    return np.array(
        [[get_feature_value(row, term) for term in terms] for row in rows], dtype=float
    )


def _sigmoid(z):
    return np.exp(-np.logaddexp(0, -z))
