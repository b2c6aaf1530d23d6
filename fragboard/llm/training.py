"""Shared training utilities: bounded sampling, an Adam optimizer and temperature scaling."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_TEMPERATURES = np.geomspace(0.25, 16, 73)


def draw(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def take_deterministic_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return up to ``size`` distinct rows, in an order independent of the partitioning."""
    return df.distinct().orderBy(draw(seed, *df.columns)).limit(size)


def approx_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample about ``size`` rows without a shuffle, or return all rows if there are fewer."""
    return df.filter(draw(seed, *df.columns) * df.count() < size)


def bounded_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of at most ``size`` distinct rows."""
    return take_deterministic_sample(approx_sample(df, 2 * size, seed), size, seed)


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    nb_steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, nb_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / nb_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out ``logits``, or 1 if there are none.

    As in Platt scaling, the targets are smoothed to allow for one unseen error. Otherwise a model
    with no validation errors would become overconfident.
    """
    nb_examples, nb_classes = logits.shape
    if not nb_examples:
        return 1.0
    targets = (nb_examples * np.eye(nb_classes)[labels] + 1) / (
        nb_examples + nb_classes
    )

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

    return float(min(_TEMPERATURES, key=log_loss))
