"""Reproducible random draws as column expressions.

A draw is a pure function of a seed, a tag naming what is drawn, and the
indices of the thing it belongs to: the 64-bit xxHash of (seed, tag, indices),
whose top 52 bits plus one half, over 2^52, give a uniform in (0, 1).  A normal
draw takes two such uniforms (tags suffixed ':a' and ':b') through Box-Muller.
Because nothing depends on row order or partitioning, any executor can
recompute any row, and the data is the same under any partition count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = float(2 ** 52)
TWO_PI = 6.283185307179586


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed, tag: str, *idx) -> Column:
    """U(0, 1), never exactly 0 or 1."""
    h = F.xxhash64(_col(seed), F.lit(tag), *[_col(i) for i in idx])
    return (F.shiftrightunsigned(h, 12).cast("double") + 0.5) / TWO_52


def normal(seed, tag: str, *idx, mean: float = 0.0, sd: float = 1.0) -> Column:
    """N(mean, sd) by Box-Muller from two independent uniforms."""
    u1 = uniform(seed, tag + ":a", *idx)
    u2 = uniform(seed, tag + ":b", *idx)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(TWO_PI) * u2)
    return F.lit(mean) + F.lit(sd) * z
