"""Statistical helpers that Spark SQL lacks.

The chi-square upper tail is the regularised upper incomplete gamma function
Q(k/2, x/2). It runs as an Arrow-batched pandas UDF on result tables that hold
one row per tested column, never on the fact table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Two units in the last place: closer than that a sum may never settle.
_EPS = 4.5e-16
_TINY = 1e-300


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) for a > 0, x >= 0.

    Series expansion below a + 1, Lentz continued fraction above; not a
    number if neither settles.
    """
    if x is None or a is None or math.isnan(x) or math.isnan(a) or a <= 0 or x < 0:
        return float("nan")
    if x == 0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    max_iter = 1000 + int(20 * math.sqrt(a))
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(max_iter):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        else:
            return float("nan")
        return max(0.0, 1.0 - total * math.exp(log_front))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, max_iter):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < _TINY:
            d = _TINY
        c = b + an / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    else:
        return float("nan")
    return math.exp(log_front) * h


def chi2_sf_value(x: float, dof: float) -> float:
    """Upper tail probability of the chi-square distribution."""
    if x is None or dof is None or dof <= 0:
        return float("nan")
    return gamma_q(dof / 2.0, x / 2.0)


@F.pandas_udf(T.DoubleType())
def _chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    out = np.full(len(x), np.nan)
    for i, (xv, kv) in enumerate(zip(x.to_numpy(dtype=float), dof.to_numpy(dtype=float))):
        if not (np.isnan(xv) or np.isnan(kv)):
            out[i] = chi2_sf_value(float(xv), float(kv))
    return pd.Series(out)


def chi2_sf(statistic, dof) -> Column:
    """Column of chi-square upper-tail p-values; null where either input is null."""
    s = F.col(statistic) if isinstance(statistic, str) else statistic
    k = F.col(dof) if isinstance(dof, str) else dof
    p = _chi2_sf_udf(s.cast("double"), k.cast("double"))
    return F.when(s.isNull() | k.isNull(), F.lit(None).cast("double")).otherwise(F.nanvl(p, F.lit(None).cast("double")))
