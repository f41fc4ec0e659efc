"""Tail probabilities for the two-sample tests.

Spark SQL has no ``erf`` or incomplete beta function, so these run as
Arrow-batched pandas UDFs. They are applied only to summary rows (one per test,
or one per resampling iteration), never to event or user rows.

* Student t two-sided tail: ``p = I_x(dof/2, 1/2)`` with ``x = dof / (dof + t^2)``,
  the regularized incomplete beta evaluated by its continued fraction
  (modified Lentz), switching to the symmetric form where that converges faster.
* Normal two-sided tail: ``p = min(1, erfc(z / sqrt 2))``.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

# The UDFs below only need numpy, pandas and math. Pickling this module by
# value ships its code with each UDF, so executors need not have the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TINY = 1e-300
_EPS = 1e-16
_MAX_ITER = 20000



def _lgamma(x: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(v) for v in np.ravel(x)], dtype=float).reshape(np.shape(x))


def _erfc(x: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(v) for v in np.ravel(x)], dtype=float).reshape(np.shape(x))


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    active = np.ones_like(x, dtype=bool)
    for m in range(1, _MAX_ITER + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = np.where(active, h * d * c, h)
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(active, h * delta, h)
        active &= np.abs(delta - 1.0) > _EPS
        if not active.any():
            return h
    raise ArithmeticError(f"the incomplete beta function did not converge in {_MAX_ITER} steps")


def regularized_incomplete_beta(x, a, b) -> np.ndarray:
    """I_x(a, b) for arrays of equal shape, 0 <= x <= 1, a, b > 0."""
    x = np.asarray(x, dtype=float)
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    out = np.full_like(x, np.nan)
    inside = (x > 0) & (x < 1)
    out[x <= 0] = 0.0
    out[x >= 1] = 1.0
    if inside.any():
        xi, ai, bi = x[inside], a[inside], b[inside]
        log_front = (_lgamma(ai + bi) - _lgamma(ai)
                     - _lgamma(bi) + ai * np.log(xi) + bi * np.log1p(-xi))
        front = np.exp(log_front)
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty_like(xi)
        if direct.any():
            res[direct] = front[direct] * _beta_continued_fraction(
                ai[direct], bi[direct], xi[direct]) / ai[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _beta_continued_fraction(
                bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
        out[inside] = res
    return out


def student_t_two_sided(t, dof) -> np.ndarray:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    t = np.asarray(t, dtype=float)
    dof = np.asarray(dof, dtype=float)
    out = np.full_like(t, np.nan)
    ok = np.isfinite(t) & np.isfinite(dof) & (dof > 0)
    if ok.any():
        x = dof[ok] / (dof[ok] + t[ok] * t[ok])
        out[ok] = regularized_incomplete_beta(x, dof[ok] / 2.0, np.full_like(x, 0.5))
    return np.clip(out, 0.0, 1.0)


def normal_two_sided(z) -> np.ndarray:
    """``min(1, erfc(z / sqrt 2))``: twice the upper normal tail at z.

    z is expected to be a magnitude statistic (such as a continuity-corrected
    ``|u - mean| - 0.5`` over sigma); a negative z gives 1.
    """
    z = np.asarray(z, dtype=float)
    out = np.full_like(z, np.nan)
    ok = np.isfinite(z)
    if ok.any():
        out[ok] = _erfc(z[ok] / math.sqrt(2.0))
    return np.minimum(out, 1.0)


@pandas_udf(T.DoubleType())
def _t_tail_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(student_t_two_sided(t.to_numpy(dtype=float, na_value=np.nan),
                                         dof.to_numpy(dtype=float, na_value=np.nan)))


@pandas_udf(T.DoubleType())
def _normal_tail_udf(z: pd.Series) -> pd.Series:
    return pd.Series(normal_two_sided(z.to_numpy(dtype=float, na_value=np.nan)))


def _nan_to_null(c: Column) -> Column:
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def t_test_p_value(t: Column, dof: Column) -> Column:
    """Two-sided Student t p-value column; NULL where t or dof is NULL."""
    return F.when(t.isNotNull() & dof.isNotNull(), _nan_to_null(_t_tail_udf(t, dof)))


def normal_p_value(z: Column) -> Column:
    """Two-sided normal p-value column, ``min(1, erfc(z/sqrt 2))``; NULL where z is NULL."""
    return F.when(z.isNotNull(), _nan_to_null(_normal_tail_udf(z)))
