"""Probability functions that Spark lacks, on whole Arrow batches."""

from __future__ import annotations

import sys
from math import lgamma
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Workers get these functions by value, so they need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRECISION = 1e-15


def gamma_probability(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Probability that a gamma variable of scale 1 is at most ``x`` (0 for x of 0 or less).

    Below ``shape + 1`` the power series converges fast; above it, the continued fraction
    of the upper part does.
    """
    shape, x = np.asarray(shape, float), np.asarray(x, float)
    out = np.zeros(len(x))
    front = np.zeros(len(x))
    some = x > 0
    front[some] = np.exp(shape[some] * np.log(x[some]) - x[some] - np.array([lgamma(a) for a in shape[some]]))

    low = some & (x < shape + 1)
    a, y = shape[low], x[low]
    term = 1 / a
    total = term.copy()
    n = 0
    while (term > total * PRECISION).any():
        n += 1
        term = term * y / (a + n)
        total += term
    out[low] = front[low] * total

    high = some & ~low
    a, y = shape[high], x[high]
    b = y + 1 - a
    d = 1 / b
    c = np.full(len(b), np.inf)
    fraction, change, n = d.copy(), np.full(len(b), 2.0), 0
    while (np.abs(change - 1) > PRECISION * 4).any() and n < 1_000_000:
        n += 1
        step = n * (a - n)
        b = b + 2
        d = 1 / (b + step * d)
        c = b + step / c
        change = d * c
        fraction *= change
    out[high] = 1 - front[high] * fraction
    return np.clip(out, 0, 1)


def gamma_cdf(shape: Column, x: Column) -> Column:
    """Probability that a gamma variable of scale 1 is at most ``x``; null if either is null."""
    def run(shape: pd.Series, x: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=x.index)
        known = shape.notna() & x.notna()
        out[known] = gamma_probability(shape[known].to_numpy(), x[known].to_numpy())
        return out.astype(object).where(known, None)

    return F.pandas_udf(run, "double")(shape, x)


def normal_quantile(p: Column, limit: float) -> Column:
    """Standard normal quantile of a probability, held within ``-limit..limit``; null for null."""
    low = NormalDist().cdf(-limit)

    def run(p: pd.Series) -> pd.Series:
        inverse = NormalDist().inv_cdf
        return pd.Series([None if v != v else -limit if v <= low else limit if v >= 1 - low else inverse(v) for v in p.astype(float)],
                         index=p.index, dtype=object)

    return F.pandas_udf(run, "double")(p)
