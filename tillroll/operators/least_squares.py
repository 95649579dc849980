"""Ordinary least squares from aggregates, so only summary statistics reach the driver."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features whose correlation matrix has an eigenvalue below this are treated as collinear.
MIN_EIGENVALUE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature column, on the original feature scale."""

    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        terms = [F.col(name) * value for name, value in self.coefficients.items()]
        return sum(terms, F.lit(self.intercept))


def all_finite(*columns: str) -> str:
    """Return a SQL condition that none of the columns is null, NaN or infinite."""
    return " AND ".join(f"abs({name}) < double('inf')" for name in columns)


def simple_regression_aggregates(x: str, y: str) -> dict[str, str]:
    """Return SQL aggregates for a simple linear regression of ``y`` on ``x``.

    The slope and intercept are null unless ``x`` has at least two distinct values. The aggregates
    use mergeable centred moments, so they work in both batch and streaming queries.
    """
    has_variance = f"min({x}) < max({x})"
    return {
        "train_rows": "count(*)",
        "slope": f"IF({has_variance}, regr_slope({y}, {x}), NULL)",
        "intercept": f"IF({has_variance}, regr_intercept({y}, {x}), NULL)",
    }


def fit_linear_model(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit an unregularized model with an intercept; return None if there is no unique solution.

    MLlib would silently return one of the many solutions in that case. Centring and scaling the
    normal equations keeps them numerically stable for features of any offset and scale.
    """
    columns = [*features, label]
    means, all_features_vary = df.selectExpr(
        f"array({', '.join(f'avg({name})' for name in columns)})",
        " AND ".join(f"min({name}) < max({name})" for name in features),
    ).first()
    if not all_features_vary:
        return None

    centred = [f"({name} - double('{mean!r}'))" for name, mean in zip(columns, means)]
    upper = np.triu_indices(len(columns))
    sums = df.selectExpr(
        *[f"sum({centred[i]} * {centred[j]})" for i, j in zip(*upper)]
    ).first()
    scatter = np.empty((len(columns), len(columns)))
    scatter[upper] = scatter.T[upper] = sums

    scales = np.sqrt(np.diag(scatter)[:-1])
    correlations = scatter[:-1, :-1] / np.outer(scales, scales)
    if (
        not np.isfinite(correlations).all()
        or np.linalg.eigvalsh(correlations)[0] < MIN_EIGENVALUE
    ):
        return None
    coefficients = np.linalg.solve(correlations, scatter[:-1, -1] / scales) / scales
    intercept = means[-1] - coefficients @ means[:-1]
    return LinearModel(float(intercept), dict(zip(features, coefficients.tolist())))
