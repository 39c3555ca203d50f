"""Compute the exact p-value of the two-sample Kolmogorov-Smirnov test by counting lattice paths (Hodges, 1958).

Under the null hypothesis, every ordering of the pooled values is equally likely. Each ordering is a lattice path whose
distance is below the observed one if it stays within a band. The band's bounds change only twice per value of the
smaller sample, and all paths are advanced between changes in one convolution. The cost therefore depends only on the
batch size: a population of a billion rows costs no more than one of a thousand.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The asymptotic p-value is used when both samples are larger than this.
MAX_EXACT_SAMPLE = 10_000
# Beyond this scaled distance the p-value is below 1e-13 and would be lost to rounding error.
MAX_SCALED_DISTANCE = 4.0
# The probability that more values of the smaller sample than this fall between two band steps is below 2^-100.
MAX_RUN_LENGTH = 128


def _compute_band_steps(n: int, m: int, height: int) -> list[tuple[int, int, int]]:
    """Return sorted (t, lower, upper) bounds on how many of the n values precede the t-th of the m for |i m - j n| < height."""
    lower_steps = ((-(-(count * m + height) // n), count + 1, n) for count in range(n))
    upper_steps = (
        (((count + 1) * m - height) // n + 1, 0, count) for count in range(n)
    )
    return [
        *sorted(step for step in (*lower_steps, *upper_steps) if 1 <= step[0] <= m),
        (m, 0, n),
    ]


def exact_p_value(distance: float, n: int, m: int) -> float:
    """Return the fraction of orderings of n and m distinct values with at least this ``distance``, accurate to about 1e-11.

    Each path step is weighted by its sample's proportion, so the counts are probabilities and cannot overflow.
    """
    n, m = sorted((n, m))
    height = round(distance * n * m)
    proportion = n / (n + m)
    if height == 0:
        return 1.0
    if distance * math.sqrt(proportion * m) > MAX_SCALED_DISTANCE:
        return 0.0
    run_lengths = np.arange(1, min(n, MAX_RUN_LENGTH) + 1)
    kernels = {0: np.ones(1)}
    path_probs = np.ones(1)
    offset = 0
    prev_position = 0
    for position, lower, upper in _compute_band_steps(n, m, height):
        step_size = position - prev_position
        prev_position = position
        if step_size not in kernels:
            kernels[step_size] = np.cumprod(
                [
                    math.exp(step_size * math.log1p(-proportion)),
                    *(proportion * (step_size + run_lengths - 1) / run_lengths),
                ]
            )
        path_probs = np.convolve(path_probs, kernels[step_size])[
            max(lower - offset, 0) : max(upper - offset + 1, 0)
        ]
        offset = max(offset, lower)
        if not len(path_probs):
            return 1.0
    in_band_prob = path_probs @ proportion ** (n - offset - np.arange(len(path_probs)))
    total_prob = math.exp(
        math.fsum(np.log(proportion * (1 + m / np.arange(1, n + 1))))
        + m * math.log1p(-proportion)
    )
    return min(max(1 - in_band_prob / total_prob, 0.0), 1.0)


def ks_exact_p_value(distance: Column, n: Column, m: Column) -> Column:
    """Apply ``exact_p_value`` to each row, returning null where both samples exceed ``MAX_EXACT_SAMPLE``."""

    def compute_p_values(
        distances: pa.Array, n_values: pa.Array, m_values: pa.Array
    ) -> pa.Array:
        rows = zip(
            distances.to_pylist(),
            n_values.to_pylist(),
            m_values.to_pylist(),
            strict=True,
        )
        return pa.array(
            [
                exact_p_value(*row) if min(row[1:]) <= MAX_EXACT_SAMPLE else None
                for row in rows
            ],
            pa.float64(),
        )

    return F.arrow_udf(compute_p_values, "double")(distance, n, m)
