"""Penalised optimal segmentation of one time-ordered series (PELT).

The search follows Killick, Fearnhead and Eckley (2012): with candidate ends on a
grid, F(0) = 0 and

    F(t) = min over kept s with t - s >= min_size of  F(s) + C(s, t) + penalty

where the smallest s wins ties, and after each t every tried s with
F(s) + C(s, t) > F(t) is discarded for good (the pruning step).  Tracing the
winners back from n gives the segment ends.  Costs compare with a relative
tolerance so that rounding in prefix sums cannot flip an exact tie.

A series reaches this module as a stream of ordered chunks.  `SeriesAccumulator`
folds the chunks into prefix sums taken only at grid points, so the memory held
for the mean-based costs is O(n / jump) rather than the series itself; the
median- and kernel-based costs keep the raw values because they need them.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np

REL_TOL = 1e-9

MODELS = ("l2", "l1", "normal", "rbf")


def greater(a, b):
    """a > b beyond the relative tolerance (elementwise)."""
    return (a - b) > REL_TOL * np.maximum(np.abs(a), np.abs(b))


@dataclass
class GridSeries:
    """A series reduced to what the segment costs need.

    pos[k] are the candidate ends (0, jump, 2*jump, ... below n, then n);
    s1/s2 hold prefix sums of (x - x0) and its square at those positions;
    ts_before[k] is the time of point pos[k] - 1 (k >= 1) and ts_at[k] the time
    of point pos[k] (k < last), as int64 ticks.
    """

    n: int
    x0: float
    pos: np.ndarray
    s1: np.ndarray
    s2: np.ndarray
    ts_before: np.ndarray
    ts_at: np.ndarray
    values: np.ndarray | None = None


class SeriesAccumulator:
    """Folds ordered chunks of one series into a `GridSeries`."""

    def __init__(self, jump: int = 5, keep_values: bool = False):
        if jump < 1:
            raise ValueError("jump must be >= 1")
        self.jump = jump
        self.keep_values = keep_values
        self.n = 0
        self.x0 = None
        self._c1 = 0.0
        self._c2 = 0.0
        self._pos: list[np.ndarray] = []
        self._s1: list[np.ndarray] = []
        self._s2: list[np.ndarray] = []
        self._tsb: list[np.ndarray] = []
        self._tsa: list[np.ndarray] = []
        self._vals: list[np.ndarray] = []
        self._first_ts = None
        self._last_ts = None

    def feed(self, values: np.ndarray, ts: np.ndarray) -> None:
        values = np.asarray(values, dtype=np.float64)
        ts = np.asarray(ts, dtype=np.int64)
        m = values.shape[0]
        if m == 0:
            return
        if self.x0 is None:
            self.x0 = float(values[0])
            self._first_ts = int(ts[0])
        off = self.n
        c = values - self.x0
        cs1 = np.cumsum(c) + self._c1
        cs2 = np.cumsum(c * c) + self._c2
        j = self.jump
        # grid positions p with off < p <= off + m: prefix sum and time of point p - 1
        first = (off // j + 1) * j
        p = np.arange(first, off + m + 1, j, dtype=np.int64)
        if p.size:
            idx = p - 1 - off
            self._pos.append(p)
            self._s1.append(cs1[idx])
            self._s2.append(cs2[idx])
            self._tsb.append(ts[idx])
        # grid positions p with off <= p < off + m: time of point p (a segment start)
        first_at = -(-off // j) * j
        pa = np.arange(first_at, off + m, j, dtype=np.int64)
        if pa.size:
            self._tsa.append(ts[pa - off])
        if self.keep_values:
            self._vals.append(values.copy())
        self._c1 = float(cs1[-1])
        self._c2 = float(cs2[-1])
        self._last_ts = int(ts[-1])
        self.n = off + m

    def finish(self) -> GridSeries:
        n, last = self.n, self._last_ts if self._last_ts is not None else 0

        def joined(parts: list[np.ndarray], first: list, end: list) -> np.ndarray:
            # column by column, so that a long series is not held twice
            whole = np.concatenate([first, *parts, end]).astype(np.float64 if isinstance(end[0], float) else np.int64, copy=False)
            parts.clear()
            return whole

        if n and n % self.jump == 0:        # the end of the series is on the grid
            for parts in (self._pos, self._s1, self._s2, self._tsb):
                parts[-1] = parts[-1][:-1]
        pos = joined(self._pos, [0], [n])
        s1, s2 = joined(self._s1, [0.0], [self._c1]), joined(self._s2, [0.0], [self._c2])
        tsb = joined(self._tsb, [0], [last])
        # ts_at has one entry per grid start 0, jump, ... below n
        tsa = joined(self._tsa, np.empty(0, dtype=np.int64), [0])
        values = np.concatenate(self._vals) if self.keep_values and self._vals else None
        return GridSeries(n, self.x0 or 0.0, pos, s1, s2, tsb, tsa, values)


def accumulate(values: np.ndarray, ts: np.ndarray | None = None, jump: int = 5,
               keep_values: bool = False) -> GridSeries:
    """One-shot helper: a whole ordered series as a `GridSeries`."""
    values = np.asarray(values, dtype=np.float64)
    if ts is None:
        ts = np.arange(values.shape[0], dtype=np.int64)
    acc = SeriesAccumulator(jump, keep_values)
    acc.feed(values, ts)
    return acc.finish()


def from_blocks(n: np.ndarray, mean: np.ndarray, m2: np.ndarray, first_ts: np.ndarray,
                last_ts: np.ndarray, jump: int) -> GridSeries:
    """A `GridSeries` from consecutive blocks of ``jump`` points (the last may be shorter).

    Each block gives its count, mean, sum of squared deviations from its mean, and
    the times of its first and last point.  Prefix sums of (x - x0), x0 being the
    first block's mean, follow exactly from those: sum (x - x0) = n (mean - x0) and
    sum (x - x0)^2 = m2 + n (mean - x0)^2.
    """
    n = np.asarray(n, dtype=np.int64)
    mean = np.asarray(mean, dtype=np.float64)
    m2 = np.asarray(m2, dtype=np.float64)
    if n.size == 0:
        return accumulate(np.empty(0), np.empty(0, dtype=np.int64), jump)
    if (n[:-1] != jump).any() or n[-1] < 1 or n[-1] > jump:
        raise ValueError("blocks must hold jump points each, the last one 1 to jump")
    x0 = float(mean[0])
    d = mean - x0
    c1 = np.cumsum(n * d)
    c2 = np.cumsum(m2 + n * d * d)
    total = int(n.sum())
    ends = np.cumsum(n)
    inner = ends < total
    pos = np.concatenate([[0], ends[inner], [total]]).astype(np.int64)
    s1 = np.concatenate([[0.0], c1[inner], [c1[-1]]])
    s2 = np.concatenate([[0.0], c2[inner], [c2[-1]]])
    last = np.asarray(last_ts, dtype=np.int64)
    first = np.asarray(first_ts, dtype=np.int64)
    tsb = np.concatenate([[0], last[:-1][inner[:-1]], [last[-1]]]).astype(np.int64)
    tsa = np.concatenate([first, [0]]).astype(np.int64)
    return GridSeries(total, x0, pos, s1, s2, tsb, tsa, None)


# ---------------------------------------------------------------- segment costs

class _MeanCost:
    """Costs that depend only on the count, sum and sum of squares of a segment."""

    def __init__(self, g: GridSeries, model: str):
        self.g = g
        self.model = model

    def __call__(self, s_idx: np.ndarray, k: int | np.ndarray) -> np.ndarray:
        g = self.g
        m = (g.pos[k] - g.pos[s_idx]).astype(np.float64)
        d1 = g.s1[k] - g.s1[s_idx]
        d2 = g.s2[k] - g.s2[s_idx]
        ss = np.maximum(d2 - d1 * d1 / m, 0.0)
        if self.model == "l2":
            return ss
        var = ss / m
        return m * np.log(var + 1e-6)


class _L1Cost:
    """Sum of absolute deviations from the segment median, each segment on its own."""

    def __init__(self, g: GridSeries):
        if g.values is None:
            raise ValueError("l1 cost needs the raw values")
        self.g = g

    def __call__(self, s_idx: np.ndarray, k: int | np.ndarray) -> np.ndarray:
        left, right = np.broadcast_arrays(self.g.pos[s_idx], self.g.pos[k])
        segments = (self.g.values[a:b] for a, b in zip(left.tolist(), right.tolist()))
        return np.array([float(np.abs(x - np.median(x)).sum()) for x in segments])


class _Deviations:
    """Sums of absolute deviations from the median, for many segments of ``values`` at once.

    The ranks of the values are laid out bit by bit (a wavelet matrix), with
    counts and sums of the values whose bit is 0.  Walking down the bits finds,
    for all segments at once and whatever their length, the sum of a segment's
    smaller half and its middle value.
    """

    def __init__(self, values: np.ndarray):
        x = values - np.median(values)
        n = x.shape[0]
        self.total = np.concatenate([[0.0], np.cumsum(x)])
        rank = np.empty(n, dtype=np.int64)
        rank[np.argsort(x, kind="stable")] = np.arange(n)
        self.levels = []
        for bit in reversed(range(max(1, (n - 1).bit_length()))):
            low = (rank >> bit) & 1 == 0
            zeros, sums = np.zeros(n + 1, dtype=np.int64), np.zeros(n + 1)
            np.cumsum(low, out=zeros[1:])
            np.cumsum(x * low, out=sums[1:])
            self.levels.append((zeros, sums))
            order = np.concatenate([np.flatnonzero(low), np.flatnonzero(~low)])
            rank, x = rank[order], x[order]
        self.last = x

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at = np.array([left, right])
        size = right - left
        total = self.total[right] - self.total[left]
        smaller = np.zeros(left.shape[0])
        wanted = size // 2
        for zeros, sums in self.levels:
            z, s = zeros[at], sums[at]
            low = z[1] - z[0]
            up = wanted >= low
            smaller += (s[1] - s[0]) * up
            wanted -= low * up
            at = np.where(up, at - z + zeros[-1], z)
        middle = self.last[at[0]] * (size % 2)
        return np.maximum(total - 2.0 * smaller - middle, 0.0)


def kth_pairwise_sqdist(x: np.ndarray, k: int) -> float:
    """The k-th smallest (0-based) squared difference over pairs i < j of a 1-D sample.

    Bisects on the difference with a pair count from a sorted copy, so it needs
    O(n) memory instead of the n^2 / 2 distances (exact up to rounding of x + d).
    """
    xs = np.sort(np.asarray(x, dtype=np.float64))
    n = xs.shape[0]
    idx = np.arange(n)

    def count_le(d: float) -> int:
        return int((np.searchsorted(xs, xs + d, side="right") - idx - 1).sum())

    # one rounding step more than the widest pair, so that it counts whatever x + d rounds to
    lo, hi = 0.0, float(xs[-1] - xs[0] + 2 * np.spacing(np.abs(xs).max()))
    if count_le(lo) > k:
        return 0.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if mid <= lo or mid >= hi:
            break
        if count_le(mid) > k:
            hi = mid
        else:
            lo = mid
    # hi is the smallest representable difference with more than k pairs at or below it;
    # the widest pair counted there is the one wanted.
    diffs = xs[np.minimum(np.searchsorted(xs, xs + hi, side="right") - 1, n - 1)] - xs
    return float(diffs.max()) ** 2


def rbf_gamma(x: np.ndarray) -> float:
    """1 / median of the pairwise squared differences (1 when that median is 0)."""
    n = x.shape[0]
    npairs = n * (n - 1) // 2
    if npairs == 0:
        return 1.0
    if npairs % 2:
        med = kth_pairwise_sqdist(x, npairs // 2)
    else:
        med = 0.5 * (kth_pairwise_sqdist(x, npairs // 2 - 1) + kth_pairwise_sqdist(x, npairs // 2))
    return 1.0 / med if med > 0 else 1.0


#: Frequencies of the kernel features, in standard deviations of the kernel's spectrum.
FREQUENCIES = np.linspace(0.0, 5.0, 65)
#: Values further than this from the median, in kernel widths, count as being there.
FURTHEST = 37.0


def kernel_features(x: np.ndarray, centre: float, gamma: float) -> np.ndarray:
    """A row of cosines and sines per value, whose products are the Gaussian kernel of two values to within 1e-5."""
    scaled = np.clip((x - centre) * np.sqrt(2.0 * gamma), -FURTHEST, FURTHEST)
    weight = np.exp(-0.5 * FREQUENCIES ** 2)
    weight[1:] *= 2.0
    scale = np.sqrt(weight / weight.sum())
    angle = scaled[:, None] * FREQUENCIES
    return np.hstack([np.cos(angle) * scale, np.sin(angle) * scale])


class _RbfCost:
    """Gaussian-kernel cost m - sum_ij K_ij / m, with K_ij = exp(-gamma (x_i - x_j)^2).

    The kernel is a weighted sum of cosines of x_i - x_j, so the sum over all
    pairs of a segment follows from the sums of each cosine and sine over its
    points.  These are held as prefix sums at grid points.  With the fixed
    frequencies above, K_ij is right to within 1e-5.
    """

    def __init__(self, g: GridSeries):
        if g.values is None:
            raise ValueError("rbf cost needs the raw values")
        self.pos = g.pos
        self.gamma, centre = rbf_gamma(g.values), float(np.median(g.values))
        self.sums = np.zeros((g.pos.shape[0], 2 * FREQUENCIES.shape[0]))
        for low in range(0, g.pos.shape[0] - 1, 1024):
            ends = g.pos[low:low + 1025]
            features = kernel_features(g.values[ends[0]:ends[-1]], centre, self.gamma)
            self.sums[low + 1:low + ends.shape[0]] = np.add.reduceat(features, ends[:-1] - ends[0], axis=0)
        np.cumsum(self.sums, axis=0, out=self.sums)

    def __call__(self, s_idx: np.ndarray, k: int | np.ndarray) -> np.ndarray:
        m = (self.pos[k] - self.pos[s_idx]).astype(np.float64)
        inside = self.sums[k] - self.sums[s_idx]
        return np.maximum(m - np.einsum("sf,sf->s", inside, inside) / m, 0.0)


def make_cost(g: GridSeries, model: str):
    if model in ("l2", "normal"):
        return _MeanCost(g, model)
    if model == "l1":
        return _L1Cost(g)
    if model == "rbf":
        return _RbfCost(g)
    raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")


def needs_values(model: str) -> bool:
    return model in ("l1", "rbf")


# ---------------------------------------------------------------- the search

#: Blocks whose sums are taken out of their arrays in one go.
TOGETHER = 65_536
#: Ends whose l1 costs are found in one go, and grid points that a table of these costs spans at least.
ENDS, TABLE = 16, 512
#: Starts in play from which a search that runs beside others thins them out.
MANY_STARTS = 48
#: Starts in play from which the l1 search thins them out, and the levels and rivals it then compares.
MANY, LEVELS, RIVALS = 32, 16, 16
#: Starts that are compared with all others when those in play are thinned out.
COMPARED = 512


def _cost_limit(g: GridSeries, penalty: float) -> float:
    """An upper bound of the least l2 cost with penalties: the best of all splits into equal parts, not too many."""
    G = g.pos.shape[0] - 1
    cost, best, step = _MeanCost(g, "l2"), np.inf, G
    while step and G // step <= TOGETHER:
        starts = np.arange(0, G, step)
        best = min(best, float(cost(starts, np.minimum(starts + step, G)).sum()) + penalty * starts.shape[0])
        step //= 2
    return best


def _may_win(pos: np.ndarray, s1: np.ndarray, s2: np.ndarray, F: np.ndarray, serving: int, tie: float,
             least: float, most: float) -> np.ndarray:
    """Which starts (ascending) can still be the best for an end to come, or within ``tie`` of it.

    If the points from a start on have mean u, the start beats a later one only for
    u in an interval around the mean between the two, and loses to an earlier one
    for u in such an interval.  A start that wins for no u from ``least`` to
    ``most`` is beaten at every end.  Only the first ``serving`` starts count as
    rivals, as the others may be too close to the next end.
    """
    rivals = np.arange(serving) if serving <= COMPARED else np.linspace(0, serving - 1, COMPARED).astype(np.int64)
    gap = (pos[rivals] - pos[:, None]).astype(np.float64)
    later, earlier = gap > 0, gap < 0
    gap[gap == 0] = 1.0
    mean = (s1[rivals] - s1[:, None]) / gap
    square = (F[rivals] - F[:, None] + tie - (s2[rivals] - s2[:, None])) / gap + mean * mean
    reach = np.sqrt(np.maximum(square, 0.0))
    left, right = mean - reach, mean + reach
    low = np.where(later, left, least).max(axis=1, initial=least)
    high = np.where(later, right, most).min(axis=1, initial=most)
    wins = np.flatnonzero((low <= high) & ~(later & (square < 0)).any(axis=1))
    # what earlier starts take from low to high, in order: is there a gap?
    low, high, taken = low[wins, None], high[wins, None], earlier[wins] & (square[wins] > 0)
    left = np.where(taken, left[wins], np.inf)
    order = np.argsort(left, axis=1)
    left = np.take_along_axis(left, order, 1)
    right = np.take_along_axis(np.where(taken, right[wins], -np.inf), order, 1)
    until = np.maximum.accumulate(np.hstack([low, right]), axis=1)
    free = (np.hstack([left, np.full_like(low, np.inf)]) >= until) & (until <= high)
    may = np.zeros(pos.shape[0], dtype=bool)
    may[wins[free.any(axis=1)]] = True
    return may


def _mean_cost_search(g: GridSeries, penalty: float, model: str, min_size: int, prune: bool,
                      vector_from: int = 48) -> list[int]:
    """The search for the mean-based costs.

    Kept candidate sets are usually a handful of starts, where per-call numpy
    overhead dominates, so they are scanned with a scalar loop over Python
    tuples.  When pruning is weak (large penalties, long quiet series) the set
    grows; with the l2 cost, starts that cannot win any more are then left out,
    which keeps the set small however long the series is.  Past ``vector_from``
    the set moves into a preallocated numpy buffer and each step is a few vector
    operations.  Both paths do the same float operations, so they agree exactly.
    """
    pos, S1, S2 = g.pos, g.s1, g.s2
    G = pos.shape[0] - 1
    vec = _MeanCost(g, model)
    normal = model == "normal"
    log = np.log
    tol = REL_TOL
    inf = float("inf")
    F = np.full(G + 1, inf)
    F[0] = 0.0
    prev = np.zeros(G + 1, dtype=np.int64)
    live = [(0, 0.0, 0.0, 0.0, 0)]   # small mode: kept starts, ascending: position, sums there, F, index
    buf = None                       # large mode: indices of kept starts in buf[:nl]
    nl = 0
    thin_at = vector_from if prune and model == "l2" else G + 2
    tie = None

    def entries(kept: np.ndarray) -> list[tuple]:
        return list(zip(pos[kept].tolist(), S1[kept].tolist(), S2[kept].tolist(), F[kept].tolist(), kept.tolist()))

    for low in range(1, G + 1, TOGETHER):
        here = slice(low, low + TOGETHER)
        for k, t, s1k, s2k in zip(range(low, G + 1), pos[here].tolist(), S1[here].tolist(), S2[here].tolist()):
            held = nl if buf is not None else len(live)
            if held >= thin_at:
                at = buf[:nl] if buf is not None else np.array([s[4] for s in live])
                if tie is None:
                    tie = 4 * tol * _cost_limit(g, penalty) + 1e-14 * float(S2[G])
                    means = np.diff(S1) / np.diff(pos)
                    least, most = float(means.min()), float(means.max())
                serving = int(np.searchsorted(pos[at], t - min_size, side="right"))
                at = at[_may_win(pos[at], S1[at], S2[at], F[at], serving, tie, least, most)]
                thin_at = max(vector_from, 2 * at.shape[0])
                if buf is not None:
                    nl = at.shape[0]
                    buf[:nl] = at
                else:
                    live = entries(at)
            if buf is None and len(live) >= vector_from:
                buf = np.empty(G + 1, dtype=np.int64)
                nl = len(live)
                buf[:nl] = [s[4] for s in live]
            elif buf is not None and nl < vector_from // 2:
                live = entries(buf[:nl])
                buf = None
            if buf is not None:
                ntried = nl
                while ntried and t - pos[buf[ntried - 1]] < min_size:
                    ntried -= 1
                if ntried:
                    ta = buf[:ntried]
                    base_a = F[ta] + vec(ta, k)
                    mn = float(base_a.min()) + penalty
                    prev[k] = int(ta[int(np.argmax(~greater(base_a + penalty, mn)))])
                    F[k] = mn
                    if prune:
                        kept = ta[~greater(base_a, mn)]
                        rest = buf[ntried:nl].copy()
                        nk = kept.shape[0]
                        buf[:nk] = kept
                        buf[nk:nk + rest.shape[0]] = rest
                        nl = nk + rest.shape[0]
                    if k < G:
                        buf[nl] = k
                        nl += 1
                continue
            ntried = len(live)
            while ntried and t - live[ntried - 1][0] < min_size:
                ntried -= 1
            if ntried:
                tried = live[:ntried]
                base = []
                for p, a, b, f, _ in tried:
                    m = t - p
                    d1 = s1k - a
                    c = (s2k - b) - d1 * d1 / m
                    if c < 0.0:
                        c = 0.0
                    if normal:
                        c = m * float(log(c / m + 1e-6))
                    base.append(f + c)
                mn = min(base) + penalty
                amn = abs(mn)
                for i, b in enumerate(base):
                    bp = b + penalty
                    d = bp - mn
                    if d <= 0.0 or d <= tol * (abs(bp) if abs(bp) > amn else amn):
                        prev[k] = tried[i][4]
                        break
                F[k] = mn
                if prune:
                    if max(base) > mn:
                        tried = [s for s, b in zip(tried, base)
                                 if b <= mn or b - mn <= tol * (abs(b) if abs(b) > amn else amn)]
                    live = tried + live[ntried:]
                if k < G:
                    live.append((t, s1k, s2k, mn, k))
    return _trace(g, prev)


class _Levels:
    """Tells which starts of the l1 search can still win, from the cost that points have at a few levels.

    What a start costs is, as a function of the level u of its segment, F plus the
    sum of |x - u| since.  All points to come add the same to every start.  From one
    of the levels to the next, what a start costs more than an earlier one is at
    least what the straight line between both says, as the difference is concave.
    For a later one it can sag below the line by half the distance of the levels for
    each point that lies between them.  A start can win where no line is above zero.
    """

    def __init__(self, values: np.ndarray, penalty: float):
        self.values, self.ends = values, [float(values.min()), float(np.nextafter(values.max(), np.inf))]
        self.chosen = self.renew = 0
        self.tie = 4 * REL_TOL * (float(np.abs(values - np.median(values)).sum()) + penalty)
        self.sums = {}                      # by position of a start: sums of |x - u|, and counts of x <= u, before it

    def _until(self, positions: list[int]) -> None:
        """Carry the sums on to these positions, ascending, and forget all others.

        Levels lie close together near the median of the points since the earliest
        start.  They are chosen anew when those points are others, or twice as many.
        """
        first, last = positions[0], positions[-1]
        if first >= self.chosen or last >= self.renew:
            self.chosen, self.renew = last, 2 * last - first
            off = np.linspace(-1.0, 1.0, LEVELS + 1)
            self.levels = np.unique([*np.quantile(self.values[first:last], 0.5 + 0.5 * off * np.abs(off)), *self.ends])
            self.sums = {first: np.zeros((2, self.levels.shape[0]))}
        known = max(self.sums)
        until, new = self.sums[known], np.array([p for p in positions if p > known])
        for low in range(known, last, TOGETHER // 8):
            x = self.values[low:min(low + TOGETHER // 8, last), None]
            sums = until + np.cumsum([np.abs(x - self.levels), x <= self.levels], axis=1).swapaxes(0, 1)
            here = new[(new > low) & (new <= low + x.shape[0])]
            self.sums.update(zip(here.tolist(), sums[here - low - 1]))
            until = sums[-1]
        self.sums = {p: self.sums[p] for p in positions}

    def may_win(self, positions: list[int], F: list[float], serving: int) -> np.ndarray:
        """Which starts (ascending) can still be the best for an end to come; the first ``serving`` count as rivals."""
        self._until(positions)
        before = np.array(list(self.sums.values()))
        cost = np.array(F)[:, None] - before[:, 0]
        between = np.diff(before[:, 1], axis=1) * np.diff(self.levels) / 2
        rivals = np.unique(np.linspace(0, serving - 1, RIVALS).astype(np.int64))
        more = cost[:, None] - cost[rivals] - self.tie
        sag = np.maximum(between[rivals] - between[:, None], 0.0)
        left, right = more[..., :-1] - sag, more[..., 1:] - sag
        # how far from the left level, at most and at least, a start must be to cost no more than the rival
        rise = right - left
        steep = np.where(rise == 0.0, 1.0, rise)
        meet = -left / steep
        most = np.where(rise > 0.0, meet, 1.0).min(axis=1)
        least = np.where(rise < 0.0, meet, 0.0).max(axis=1)
        never = ((left > 0.0) & (right > 0.0)).any(axis=1)
        return ((np.maximum(least, 0.0) <= np.minimum(most, 1.0)) & ~never).any(axis=1)


def _median_cost_search(g: GridSeries, penalty: float, min_size: int, prune: bool) -> list[int]:
    """The search for the l1 cost.

    A few ends at a time get their costs in one go, from every start in play and
    from each other.  Costs are looked up in a table of the points since the
    earliest start in play, so a long series never has a table of its own length.
    """
    pos, tol = g.pos, REL_TOL
    G = pos.shape[0] - 1
    prev = np.zeros(G + 1, dtype=np.int64)
    live = [(0, 0, 0.0)]                    # kept starts, ascending: index, position, F
    table, since, until = None, 0, 0        # costs between the grid points since and until
    levels, thin_at = None, MANY if prune else G + 2
    for low in range(1, G + 1, ENDS):
        if len(live) >= thin_at:
            levels = levels or _Levels(g.values, penalty)
            places = [s[1] for s in live]
            serving = bisect_right(places, pos[low] - min_size)
            live = [s for s, may in zip(live, levels.may_win(places, [s[2] for s in live], serving)) if may]
            thin_at = max(MANY, 2 * len(live))
        ends = np.arange(low, min(low + ENDS, G + 1))
        if ends[-1] > until:
            since = live[0][0]
            until = min(G, low + max(TABLE, 2 * (low - since)))
            table = _Deviations(g.values[pos[since]:pos[until]])
        starts = np.concatenate([np.array([s[0] for s in live]), ends[:-1]])
        end, start = np.nonzero(starts < ends[:, None])
        costs = np.zeros((ends.shape[0], starts.shape[0]))
        costs[end, start] = table(pos[starts[start]] - pos[since], pos[ends[end]] - pos[since])
        column = dict(zip(starts.tolist(), range(starts.shape[0])))
        for k, t, cost in zip(ends.tolist(), pos[ends].tolist(), costs.tolist()):
            ntried = len(live)
            while ntried and t - live[ntried - 1][1] < min_size:
                ntried -= 1
            if not ntried:
                continue
            tried = live[:ntried]
            base = [f + cost[column[i]] for i, _, f in tried]
            best = min(base) + penalty
            for (i, _, _), b in zip(tried, base):
                if b + penalty - best <= tol * max(b + penalty, best):
                    prev[k] = i
                    break
            if prune and max(base) > best:
                tried = [s for s, b in zip(tried, base) if b - best <= tol * max(b, best)]
                live = tried + live[ntried:]
            live.append((k, t, best))
    return _trace(g, prev)


def ends_side_by_side(series: list[GridSeries], penalties: list[float], min_size: int = 2) -> list[list[list[int]]]:
    """For each series and each penalty, what ``segment_ends`` finds with the l2 cost.

    All searches take their steps together, so that one numpy call serves them all.
    """
    searches = sorted(((i, j) for i in range(len(series)) for j in range(len(penalties))),
                      key=lambda s: -series[s[0]].pos.shape[0])
    sizes = np.array([g.pos.shape[0] for g in series])
    offsets = np.cumsum(sizes) - sizes
    pos, S1, S2 = (np.concatenate([getattr(g, name) for g in series]) for name in ("pos", "s1", "s2"))
    own = np.array([i for i, _ in searches])
    first, last, pen = offsets[own], sizes[own] - 1, np.array([penalties[j] for _, j in searches])
    room = np.cumsum(last + 1) - last - 1
    best_start = np.zeros(int((last + 1).sum()), dtype=np.int64)
    thin_at = np.full(len(searches), MANY_STARTS)
    bounds = {}
    # kept starts of all searches, ascending within each: search, place in its grid, position, sums there, F
    who, at = np.arange(len(searches)), np.zeros(len(searches), dtype=np.int64)
    p, a, b, f = pos[first], S1[first], S2[first], np.zeros(len(searches))
    for k in range(1, int(last.max()) + 1):
        active = int(np.searchsorted(-last, -k, side="right"))
        if active < thin_at.shape[0]:
            on = who < active
            who, at, p, a, b, f = (x[on] for x in (who, at, p, a, b, f))
            thin_at = thin_at[:active]
        here = first[:active] + k
        t, s1, s2 = pos[here], S1[here], S2[here]
        if k % 16 == 0:
            held = np.bincount(who, minlength=active)
            for r in np.flatnonzero(held >= thin_at).tolist():
                g, mine = series[own[r]], np.flatnonzero(who == r)
                if r not in bounds:
                    means = np.diff(g.s1) / np.diff(g.pos)
                    bounds[r] = 4 * REL_TOL * _cost_limit(g, pen[r]) + 1e-14 * float(g.s2[-1]), float(means.min()), float(means.max())
                serving = int(np.searchsorted(p[mine], t[r] - min_size, side="right"))
                may = _may_win(p[mine], a[mine], b[mine], f[mine], serving, *bounds[r])
                thin_at[r] = max(MANY_STARTS, 2 * int(may.sum()))
                on = np.ones(who.shape[0], dtype=bool)
                on[mine[~may]] = False
                who, at, p, a, b, f = (x[on] for x in (who, at, p, a, b, f))
        m = t[who] - p
        ready = m >= min_size
        d = s1[who] - a
        base = f + np.maximum((s2[who] - b) - d * d / m, 0.0)
        least = np.full(active, np.inf)
        np.minimum.at(least, who, np.where(ready, base, np.inf))
        least += pen[:active]
        limit = least[who]
        wins = np.flatnonzero(ready & ~greater(base + pen[who], limit))[::-1]
        best_start[room[who[wins]] + k] = at[wins]      # of several, the earliest start is written last
        kept = ~(ready & greater(base, limit))
        new = np.flatnonzero(np.isfinite(least))
        who, at = np.concatenate([who[kept], new]), np.concatenate([at[kept], np.full(new.shape[0], k)])
        p, a, b, f = (np.concatenate([x[kept], y[new]]) for x, y in ((p, t), (a, s1), (b, s2), (f, least)))
    found = [[[] for _ in penalties] for _ in series]
    for r, (i, j) in enumerate(searches):
        found[i][j] = _trace(series[i], best_start[room[r]:room[r] + last[r] + 1])
    return found


def _optimal_search(g: GridSeries, penalty: float, min_size: int) -> list[int]:
    """The true optimum for the l2 cost, as if every start were tried for every end.

    A start that loses at t to a break there goes on losing to it at every end
    that t itself can serve as a start, min_size points later.  Only from there
    on is it left out, and only if it lost by more than any tie could span.
    """
    pos, cost = g.pos, _MeanCost(g, "l2")
    G = pos.shape[0] - 1
    tie = 4 * REL_TOL * (float(g.s2[G]) + penalty)
    F = np.full(G + 1, np.inf)
    F[0] = 0.0
    prev = np.zeros(G + 1, dtype=np.int64)
    live = np.zeros(1, dtype=np.int64)
    until = np.full(G + 1, np.iinfo(np.int64).max)      # a start serves ends before this position
    for k in range(1, G + 1):
        t = pos[k]
        live = live[until[live] > t]
        tried = live[t - pos[live] >= min_size]
        if tried.size:
            base = F[tried] + cost(tried, k)
            total = base + penalty
            F[k] = total.min()
            prev[k] = tried[int(np.argmax(~greater(total, F[k])))]
            lost = tried[base - F[k] > tie]
            until[lost] = np.minimum(until[lost], t + min_size)
        if np.isfinite(F[k]) and k < G:
            live = np.append(live, k)
    return _trace(g, prev)


def first_alert(g: GridSeries, penalty: float, jump: int = 5, min_size: int = 2,
                min_points: int = 10) -> tuple[int, int] | None:
    """The fewest first points in which the search finds a break, and the first break it finds there.

    ``g`` has every position (a grid of 1); breaks lie on multiples of ``jump``.
    What the search knows at a multiple of ``jump`` serves all longer beginnings
    of the series, so each point costs one more step, not a new search.
    """
    cost = _MeanCost(g, "l2")
    F = np.full(g.n + 1, np.inf)
    F[0] = 0.0
    prev = np.zeros(g.n + 1, dtype=np.int64)
    live = np.zeros(1, dtype=np.int64)
    for t in range(1, g.n + 1):
        if t % jump and t < min_points:
            continue
        ready = t - live >= min_size
        tried = live[ready]
        if tried.size:
            base = F[tried] + cost(tried, t)
            total = base + penalty
            best = total.min()
            start = int(tried[int(np.argmax(~greater(total, best)))])
            if start and t >= min_points:
                while prev[start]:
                    start = int(prev[start])
                return t, start
            if t % jump == 0:
                F[t], prev[t] = best, start
                live = np.concatenate([tried[~greater(base, best)], live[~ready]])
        if t % jump == 0 and np.isfinite(F[t]):
            live = np.append(live, t)
    return None


def _trace(g: GridSeries, prev: np.ndarray) -> list[int]:
    """Segment ends from the winning start of each end."""
    k = g.pos.shape[0] - 1
    ends = []
    while k > 0:
        ends.append(int(g.pos[k]))
        k = int(prev[k])
    return ends[::-1]


def segment_ends(g: GridSeries, penalty: float, model: str = "l2", min_size: int = 2,
                 prune: bool = True, cost=None) -> list[int]:
    """Segment ends b1 < ... < bk < n followed by n, from the penalised search.

    ``cost`` is the series' own ``make_cost(g, model)``, where it is at hand.
    Without ``prune`` the result is the true optimum.
    """
    G = g.pos.shape[0] - 1
    if G <= 0:
        return [g.n] if g.n > 0 else []
    if model == "l2" and not prune:
        return _optimal_search(g, float(penalty), min_size)
    if model in ("l2", "normal"):
        return _mean_cost_search(g, float(penalty), model, min_size, prune)
    if model == "l1":
        return _median_cost_search(g, float(penalty), min_size, prune)
    cost = cost if cost is not None else make_cost(g, model)
    pos = g.pos
    F = np.full(G + 1, np.inf)
    F[0] = 0.0
    prev = np.zeros(G + 1, dtype=np.int64)
    live = np.zeros(1, dtype=np.int64)      # kept candidate starts, ascending
    for k in range(1, G + 1):
        t = pos[k]
        ok = (t - pos[live]) >= min_size
        tried = live[ok]
        if tried.size:
            base = F[tried] + cost(tried, k)
            tot = base + penalty
            mn = tot.min()
            w = int(np.argmax(~greater(tot, mn)))
            F[k] = mn
            prev[k] = tried[w]
            if prune:
                tried = tried[~greater(base, mn)]
            live = np.concatenate([tried, live[~ok]])
        if np.isfinite(F[k]) and k < G:
            live = np.append(live, k)
    return _trace(g, prev)


def segments(g: GridSeries, ends: list[int], model: str = "l2", cost=None):
    """Per-segment rows (start, end, n, start_ts, end_ts, mean, sd, cost) for the given ends."""
    cost = cost if cost is not None else make_cost(g, model)
    at = np.searchsorted(g.pos, np.concatenate([[0], ends]))
    a, b = at[:-1], at[1:]
    m = g.pos[b] - g.pos[a]
    off = (g.s1[b] - g.s1[a]) / m
    var = np.maximum((g.s2[b] - g.s2[a]) / m - off ** 2, 0.0)
    columns = (g.pos[a], g.pos[b], m, g.ts_at[a], g.ts_before[b], g.x0 + off, np.sqrt(var), cost(a, b))
    return list(zip(*(c.tolist() for c in columns)))
