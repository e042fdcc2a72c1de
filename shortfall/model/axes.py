"""PCA rotation of the model inputs, so that training converges in fewer passes over the data.

The count features are correlated and the class indicators sum to one, which slows gradient-based
optimization. Projecting onto the principal axes decorrelates them and more than halves the number
of iterations. Rotation preserves the L2 norm of the coefficients, so the optimum is unchanged.
"""

import numpy as np
from pyspark.sql import DataFrame

from shortfall.model.inputs import Design

# On an axis with less variance than this, floating-point error could be mistaken for signal.
MIN_AXIS_VARIANCE = 1e-6


def principal_axes(design: Design) -> np.ndarray:
    """Return a matrix with one row per input, whose orthonormal columns span all variation in the inputs."""
    axes = np.eye(len(design.inputs))
    terms = [feature.term for feature in design.inputs]

    varying_indices = [
        index for index, term in enumerate(terms) if (term, term) in design.correlations
    ]
    if varying_indices:
        eigenvalues, eigenvectors = np.linalg.eigh(
            [
                [design.correlations[terms[a], terms[b]] for b in varying_indices]
                for a in varying_indices
            ]
        )
        if eigenvalues[0] > MIN_AXIS_VARIANCE:
            axes[np.ix_(varying_indices, varying_indices)] = eigenvectors

    indicator_indices = [
        index
        for index, feature in enumerate(design.inputs)
        if feature.bucket is not None
    ]
    if len(indicator_indices) < 2:
        return axes
    means = np.array([design.inputs[index].mean for index in indicator_indices])
    stddevs = np.sqrt(means * (1 - means))
    _, eigenvectors = np.linalg.eigh(
        (np.diag(means) - np.outer(means, means)) / np.outer(stddevs, stddevs)
    )
    axes[np.ix_(indicator_indices, indicator_indices)] = eigenvectors
    # Drop the first indicator axis: it represents the sum of the indicators, which is constant.
    return np.delete(axes, indicator_indices[0], axis=1)


def with_rotated_values(df: DataFrame, design: Design, output_col: str) -> DataFrame:
    """Add an array column of the standardized inputs projected onto the principal axes."""
    scaled = df.selectExpr(
        "*",
        *(
            f"{feature.scaled_sql} AS x{index}"
            for index, feature in enumerate(design.inputs)
        ),
    )
    projections = (
        " + ".join(
            f"{weight!r}D * x{index}" for index, weight in enumerate(axis) if weight
        )
        for axis in principal_axes(design).T.tolist()
    )
    return scaled.selectExpr(
        *df.columns, f"array({', '.join(projections)}) AS {output_col}"
    )
