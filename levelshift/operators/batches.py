"""Helpers for partition functions over Arrow batches sorted by a key."""

from typing import Callable, Iterator, Sequence

import numpy as np
import pandas as pd


def key_runs(batch: pd.DataFrame, keys: Sequence[str]) -> tuple[list[int], list[np.ndarray]]:
    """Start offsets of the runs of equal keys in a key-sorted batch (the batch length
    appended), and the key columns as arrays."""
    n = batch.shape[0]
    cols = [batch[k].to_numpy() for k in keys]
    change = np.zeros(n, dtype=bool)
    if n:
        change[0] = True
    for c in cols:
        change[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(change).tolist() + [n], cols


def runs(batches: Iterator[pd.DataFrame], keys: Sequence[str],
         columns: dict[str, Callable[[pd.DataFrame], np.ndarray]]) -> Iterator[tuple[tuple, dict]]:
    """(key, {name: array}) for every run of equal keys, in order.

    ``columns`` maps each output name to a function extracting an array from a
    batch.  A group cut by a batch boundary comes out as consecutive runs with
    the same key.
    """
    for b in batches:
        if b.shape[0] == 0:
            continue
        starts, kcols = key_runs(b, keys)
        arrays = {name: get(b) for name, get in columns.items()}
        for a, e in zip(starts[:-1], starts[1:]):
            yield tuple(c[a] for c in kcols), {name: v[a:e] for name, v in arrays.items()}


def groups(batches: Iterator[pd.DataFrame], keys: Sequence[str],
           columns: dict[str, Callable[[pd.DataFrame], np.ndarray]]) -> Iterator[tuple[tuple, dict]]:
    """(key, {name: array}) once per whole group, joining its runs across batches."""
    cur, parts = None, []

    def joined() -> dict:
        # column by column, so that the runs of a long group are not all held twice
        group = {c: np.concatenate([p.pop(c) for p in parts]) for c in list(parts[0])}
        parts.clear()
        return group

    for key, arrays in runs(batches, keys, columns):
        if parts and key != cur:
            yield cur, joined()
        cur = key
        parts.append(arrays)
    if parts:
        yield cur, joined()
