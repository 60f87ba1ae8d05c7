"""Solve small systems of normal equations on the driver, using terms aggregated by Spark."""

from collections.abc import Hashable, Mapping

import numpy as np
from pyspark.sql import DataFrame, Row

# One term per pair of services, so this allows 1,000 services.
MAX_TERMS = 1_000_000


def collect_terms(terms: DataFrame) -> list[Row]:
    """Collect the aggregated terms to the driver, raising ``ValueError`` if there are too many to solve in memory."""
    rows = terms.limit(MAX_TERMS + 1).collect()
    if len(rows) > MAX_TERMS:
        raise ValueError(
            f"the system has more than {MAX_TERMS} terms; check the service ids in the input"
        )
    return rows


def solve_linear_system(
    matrix: Mapping[tuple[Hashable, Hashable], float], rhs: Mapping[Hashable, float]
) -> dict:
    """Solve a square linear system whose rows and columns are indexed by the keys of ``rhs``."""
    index = {name: position for position, name in enumerate(rhs)}
    dense = np.zeros((len(index), len(index)))
    for (row, column), value in matrix.items():
        dense[index[row], index[column]] = value
    return dict(
        zip(
            index,
            np.linalg.solve(dense, np.array(list(rhs.values()), dtype=float)).tolist(),
        )
    )
