"""Multiplicative updates of the factor model over blocks of devices.

A block holds the ratings of some devices and their factors as NumPy arrays. The
brand factors, a small table, come to every task. A pass over the blocks gives the
devices' new factors and, per task, the sums from which the brands' new factors
follow. Several models can share a pass, since it reads the same ratings for all.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ratings of a block, which bounds what a task holds at once; a device is never split.
BLOCK_RATINGS = 100_000
#: Brands whose sums travel together.
_BRANDS_TOGETHER = 1024


def blocks(rows: Iterable, sizes: list[int]) -> Iterator[dict]:
    """Blocks from rows of (userid, numbers of its rated brands, their shares, starting factors).

    device, brand and share have a value per rating, factors an array (factor, device) per model.
    """
    users, rated, shares, starts, n = [], [], [], [], 0

    def block() -> dict:
        start = np.array(starts, dtype=np.float64).T
        return {
            "users": users,
            "device": np.repeat(np.arange(len(users), dtype=np.int32), [len(r) for r in rated]),
            "brand": np.fromiter(chain.from_iterable(rated), np.int32, n),
            "share": np.fromiter(chain.from_iterable(shares), np.float64, n),
            "factors": [np.ascontiguousarray(start[:size]) for size in sizes],
        }

    for userid, numbers, values, start in rows:
        users.append(userid), rated.append(numbers), shares.append(values), starts.append(start)
        n += len(numbers)
        if n >= BLOCK_RATINGS:
            yield block()
            users, rated, shares, starts, n = [], [], [], [], 0
    if users:
        yield block()


def updated(old: np.ndarray, num: np.ndarray, den: np.ndarray, n_rated: np.ndarray, reg: float) -> np.ndarray:
    """New factors from the old and their sums; 0 where the denominator is."""
    below = den + reg * n_rated * old
    return np.divide(old * num, below, out=np.zeros_like(old), where=below != 0)


def _step(block: dict, p: np.ndarray, q: np.ndarray, reg: float, sums: np.ndarray) -> tuple[np.ndarray, float]:
    """The devices' new factors and the squared error of the old; adds to the brands' `sums`."""
    device, brand, share = block["device"].astype(np.intp), block["brand"].astype(np.intp), block["share"]
    first = np.flatnonzero(np.diff(device, prepend=-1))  # every device has ratings, and they lie together
    of_device, of_brand = p.take(device, axis=1), q.take(brand, axis=1)
    est = np.zeros(len(share))
    for pf, qf in zip(of_device, of_brand):
        est += pf * qf
    num, den = np.empty_like(p), np.empty_like(p)
    for f, (pf, qf) in enumerate(zip(of_device, of_brand)):
        num[f] = np.add.reduceat(qf * share, first)
        den[f] = np.add.reduceat(qf * est, first)
        sums[0, f] += np.bincount(brand, pf * share, q.shape[1])
        sums[1, f] += np.bincount(brand, pf * est, q.shape[1])
    off = share - np.clip(est, 0.0, 1.0)
    return updated(p, num, den, np.diff(first, append=len(device)), reg), float(off @ off)


def epoch(shared, regs: dict[int, float]):
    """A pass for the models numbered in `regs`; `shared` broadcasts every model's brand factors (factor, brand).

    Gives the new blocks, then ((model, first brand), sums) and ((model, None), squared error).
    """

    def run(items: Iterator) -> Iterator:
        q = shared.value
        sums = {m: np.zeros((2, *q[m].shape)) for m in regs}
        squares = dict.fromkeys(regs, 0.0)
        for block in items:
            if isinstance(block, tuple):
                continue  # sums of the pass before
            factors = list(block["factors"])
            for m, reg in regs.items():
                factors[m], off = _step(block, factors[m], q[m], reg, sums[m])
                squares[m] += off
            yield block | {"factors": factors}
        for m in regs:
            yield (m, None), squares[m]
            for first in range(0, q[m].shape[1], _BRANDS_TOGETHER):
                yield (m, first), sums[m][:, :, first : first + _BRANDS_TOGETHER]

    return run


def packets(brands: int) -> int:
    """Pairs that a task of `epoch` gives for a model with so many brands, its error among them."""
    return 1 + -(-brands // _BRANDS_TOGETHER)


def sums_of(items: Iterator) -> Iterator:
    return (item for item in items if isinstance(item, tuple))


def device_factors(model: int):
    """Rows of (userid, factors) of one model."""

    def run(items: Iterator) -> Iterator:
        for block in items:
            if isinstance(block, dict):
                yield from zip(block["users"], block["factors"][model].T.tolist())

    return run
