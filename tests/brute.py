"""Deliberately plain re-statements of the segmentation rules, used only to check the kernel.

Costs are computed directly from the raw segment values (no prefix sums) and
the search is a literal loop over candidates.
"""

import math

import numpy as np

REL = 1e-9


def _gt(a, b):
    return a - b > REL * max(abs(a), abs(b))


def cost(x, s, t, model="l2"):
    seg = np.asarray(x[s:t], dtype=np.float64)
    m = t - s
    if callable(model):
        return model(seg)
    if model == "l2":
        mu = seg.mean()
        return float(((seg - mu) ** 2).sum())
    if model == "l1":
        return float(np.abs(seg - np.median(seg)).sum())
    if model == "normal":
        mu = seg.mean()
        v = float(((seg - mu) ** 2).sum()) / m
        return m * math.log(v + 1e-6)
    raise ValueError(model)


def search(x, penalty=10.0, jump=5, min_size=2, prune=True, model="l2"):
    n = len(x)
    grid = list(range(jump, n, jump)) + [n]
    F = {0: 0.0}
    prev = {}
    kept = [0]
    for t in grid:
        tried = [s for s in kept if t - s >= min_size]
        rest = [s for s in kept if t - s < min_size]
        if not tried:
            kept = kept + [t] if False else kept
            continue
        vals = [(F[s] + cost(x, s, t, model), s) for s in tried]
        best = min(v + penalty for v, _ in vals)
        winner = next(s for v, s in vals if not _gt(v + penalty, best))
        F[t] = best
        prev[t] = winner
        if prune:
            tried = [s for v, s in vals if not _gt(v, best)]
        kept = tried + rest
        if t < n:
            kept.append(t)
    ends = []
    t = n
    while t > 0:
        ends.append(t)
        t = prev[t]
    return sorted(ends)
