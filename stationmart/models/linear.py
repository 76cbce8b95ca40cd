"""Single-pass ridge regression: Spark aggregates the normal equations, and only those sums reach the driver."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RidgeFit:
    """A linear model without intercept, for features expressed as deviations from a baseline.

    Null features are treated as zero. The penalty is a zero-coefficient prior with the weight of `prior_rows`
    rows, so with little or no training data the prediction shrinks to zero.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        target: str,
        prior_rows: float = 20.0,
    ):
        self.features = list(features)
        self._prior_rows = prior_rows
        terms = [_zero_if_null(name) for name in (*features, target)]
        index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
        labeled = rows.filter(F.col(target).isNotNull())
        self.n_rows, *sums = labeled.agg(
            F.count("*"), *(F.sum(terms[i] * terms[j]) for i, j in index_pairs)
        ).first()
        self._sums = np.zeros((len(terms), len(terms)))
        for (i, j), total in zip(index_pairs, sums):
            self._sums[i, j] = self._sums[j, i] = total or 0.0

    def coefficients(self, features: Sequence[str] | None = None) -> dict[str, float]:
        """Solve for the coefficients of the full model, or of a model restricted to `features`."""
        features = self.features if features is None else features
        indices = [self.features.index(name) for name in features]
        gram = self._sums[np.ix_(indices, indices)]
        penalty = np.diag(gram.diagonal() * self._prior_rows / max(self.n_rows, 1))
        solution = np.linalg.lstsq(gram + penalty, self._sums[indices, -1], rcond=None)[
            0
        ]
        return dict(zip(features, solution.tolist()))

    def prediction(self, features: Sequence[str] | None = None) -> Column:
        return sum(
            _zero_if_null(name) * weight
            for name, weight in self.coefficients(features).items()
        )


def _zero_if_null(name: str) -> Column:
    return F.coalesce(name, F.lit(0.0))
