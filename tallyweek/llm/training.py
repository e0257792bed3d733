"""Shared classifier training utilities: fold assignment, bounded sampling and logistic regression."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, xxhash64


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` cast to a string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hash, so the result is deterministic across input orderings and retries."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the fitted coefficients followed by the intercept. Targets may be soft labels."""
    design = np.column_stack([features, np.ones(len(features))])
    return minimise_newton(
        partial(logistic_sums, design, targets, weights),
        features.shape[1],
        weights.sum(),
        ridge,
    )


def logistic_sums(
    design: np.ndarray,
    targets: np.ndarray | int,
    weights: np.ndarray,
    trial: np.ndarray,
) -> tuple:
    """Return the log loss, gradient and Hessian at ``trial``. All three can be summed across row batches."""
    logits = design @ trial
    loss = weights @ (np.logaddexp(0, logits) - targets * logits)
    probs = sigmoid(logits)
    return (
        loss,
        design.T @ (weights * (probs - targets)),
        (design.T * (weights * probs * (1 - probs))) @ design,
    )


def minimise_newton(
    objective: Callable[[np.ndarray], tuple],
    num_features: int,
    total_weight: float,
    ridge: float,
) -> np.ndarray:
    """Return the coefficients and intercept that minimise the L2-penalised loss, by Newton's method with step halving."""
    penalty = np.append(np.full(num_features, ridge), 1e-9)

    def penalised_objective(trial: np.ndarray) -> tuple:
        loss, gradient, hessian = objective(trial)
        return (
            loss + penalty @ trial**2 / 2,
            gradient + penalty * trial,
            hessian + np.diag(penalty),
        )

    params = np.zeros(num_features + 1)
    current = penalised_objective(params)
    while True:
        previous_loss, gradient, hessian = current
        step = np.linalg.solve(hessian, gradient)
        while (current := penalised_objective(params - step))[0] > previous_loss:
            step /= 2
        params -= step
        if not previous_loss - current[0] > 1e-10 * total_weight:
            return params
