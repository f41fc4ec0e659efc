"""Seeded, partition-independent random numbers from hashes.

``rand(seed)`` depends on how rows are split into partitions, so resampling
derives every draw from ``xxhash64`` of its own coordinates (seed, user,
replicate, ...). Reruns with the same seed give the same rows on any cluster.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def uniform(*parts: Column) -> Column:
    """A uniform double in [0, 1) from the hash of ``parts``."""
    h = F.xxhash64(*parts)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def poisson_cdf(mean: float, k_max: int) -> list[float]:
    """P(X <= k) for k = 0..k_max of a Poisson distribution."""
    out, term, total = [], math.exp(-mean), 0.0
    for k in range(k_max + 1):
        total += term
        out.append(total)
        term *= mean / (k + 1)
    return out


# Poisson(1) mass above 20 is below 1e-19, far under the 2^-53 grid of uniform().
_POISSON1_CDF = poisson_cdf(1.0, 20)


def poisson1(*parts: Column) -> Column:
    """A Poisson(1) draw from the hash of ``parts``."""
    return poisson1_quantile(uniform(*parts))


def poisson1_quantile(u: Column) -> Column:
    """The Poisson(1) value of a uniform draw: the number of CDF steps at or below ``u``."""
    w = F.lit(0)
    for c in _POISSON1_CDF:
        w = w + F.when(u >= F.lit(c), 1).otherwise(0)
    return w.cast("long")


def index_below(n: Column, *parts: Column) -> Column:
    """A uniform integer in [0, n) from the hash of ``parts``."""
    return F.pmod(F.xxhash64(*parts), n.cast("long"))
