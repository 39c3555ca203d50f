"""Test exact Kolmogorov-Smirnov p-values against brute-force enumeration and integer lattice path counts."""

import json
import math
from collections import Counter
from itertools import accumulate, combinations

import pytest

from siftmill.operators.churn.lattice_paths import exact_p_value
from siftmill.plans.churn import monitoring
from tests.support import timestamp_at, rows


def brute_force_p_values(n: int, m: int) -> dict[float, float]:
    """Map each possible KS statistic to the fraction of sample orderings with a statistic at least as large."""
    paths = (
        accumulate(m if i in ranks else -n for i in range(n + m))
        for ranks in combinations(range(n + m), n)
    )
    counts = Counter(max(map(abs, path)) for path in paths)
    return {
        stat
        / (n * m): sum(counts[other] for other in counts if other >= stat)
        / counts.total()
        for stat in counts
    }


def path_count_p_value(boundary: int, n: int, m: int) -> float:
    paths = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            paths[j] = (paths[j] + (paths[j - 1] if j else 0)) * (
                abs(i * m - j * n) < boundary
            )
    return 1 - paths[m] / math.comb(n + m, n)


@pytest.mark.parametrize(("n", "m"), [(1, 1), (1, 9), (2, 13), (5, 5), (7, 4), (6, 9)])
def test_small_samples_match_brute_force(n, m):
    expected = brute_force_p_values(n, m) | {0.0: 1.0}
    assert {
        distance: exact_p_value(distance, n, m) for distance in expected
    } == pytest.approx(expected)


@pytest.mark.parametrize(("n", "m"), [(12, 5000), (150, 151), (300, 700)])
@pytest.mark.parametrize("scaled", [0.4, 1.36, 3.0, 4.1])
def test_larger_samples_match_full_lattice_path_count(n, m, scaled):
    boundary = min(round(scaled * math.sqrt(n * m * (n + m))), n * m)
    assert exact_p_value(boundary / (n * m), n, m) == pytest.approx(
        path_count_p_value(boundary, n, m), abs=1e-11
    )


def test_large_population_converges_to_one_sample_p_values():
    assert exact_p_value(0.9, 3, 10**9) == pytest.approx(2 * 0.1**3, rel=1e-5)
    assert exact_p_value(1.3581 / 100, 10_000, 10**9) == pytest.approx(0.05, abs=1e-3)


def test_only_exact_p_value_detects_drift_in_small_batch(spark, tables):
    tables.add(
        "subscribers",
        [{"row_id": months, "tenure": months} for months in range(10, 22)],
    )
    batch = {"batch_id": 1, "endpoint": "/drift", "posted_at": timestamp_at()}
    data = tables.add(
        "posted_records",
        [batch | {"record_id": n, "body": json.dumps({"tenure": n})} for n in (1, 2)],
    )
    [exact], [asymptotic] = (
        rows(job(spark, data))
        for job in (monitoring.drift_ks_exact, monitoring.drift_ks_test)
    )
    assert exact["p_value"] == pytest.approx(brute_force_p_values(2, 12)[1.0])
    assert exact["ks_drift"] and not asymptotic["ks_drift"]
