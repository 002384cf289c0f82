"""BagMinHash: signatures of weighted sets whose components agree as often as the sets overlap.

Every element has, for each stretch [0,1), [1,2), [2,4), [4,8), ... of the weight axis, a Poisson
process of points (time, component, place).  A set with weight w owns an element's points at places
below w, and each component of its signature is the earliest time among the points it owns.  Two
sets agree on a component exactly if that earliest point lies in both, which has the probability of
the weighted Jaccard similarity, sum of minima over sum of maxima.  Points are drawn in order of
time and only until all components are filled, and a stretch twice as long costs no more, so heavy
elements are as cheap as light ones.
"""

from __future__ import annotations

import numpy as np

from staylens.llm.text_arrays import mix

_U = np.uint64


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from the upper 53 bits."""
    return ((x >> _U(11)).astype(np.float64) + 1) * 2.0 ** -53


def _stretches(owner: np.ndarray, element: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each element, the stretches that begin below its weight: (row, seed, begin, length)."""
    rows, seeds, begins, lengths = [], [], [], []
    row, begin, length = np.arange(len(owner)), 0, 1
    while len(row):
        rows.append(row)
        seeds.append(mix(element[row] + _U(begin * 0xD6E8FEB86659FD93 % (1 << 64))))
        begins.append(np.full(len(row), begin))
        lengths.append(np.full(len(row), length))
        begin, length = begin + length, max(1, begin + length)
        row = row[weight[row] > begin]
    return tuple(map(np.concatenate, (rows, seeds, begins, lengths)))


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, size: int) -> np.ndarray:
    """The ``sets`` x ``size`` signature of sets given as (set number, element hash, weight >= 1).

    No element may occur twice in a set.  A set without elements has infinity everywhere.
    """
    out = np.full((sets, size), np.inf)
    if not len(owner):
        return out
    total = np.bincount(owner, weight, sets)
    row, seed, begin, length = _stretches(owner, element, weight)
    until = np.where(total > 0, (np.log(size) + 4) / np.maximum(total, 1), 0)
    todo = np.ones(sets, bool)
    while True:
        chosen = todo[owner[row]]
        _race(out, owner[row[chosen]], seed[chosen], begin[chosen], length[chosen], weight[row[chosen]], until, size)
        todo = np.isinf(out).any(axis=1) & (total > 0)
        if not todo.any():
            return out
        until *= 3  # a few sets lack a component: draw their points over a longer time


def _race(out: np.ndarray, owner: np.ndarray, seed: np.ndarray, begin: np.ndarray, length: np.ndarray,
          weight: np.ndarray, until: np.ndarray, size: int) -> None:
    """Draw each process's points up to its set's time limit and keep the earliest of each component."""
    time, flat, drawn = np.zeros(len(owner)), out.reshape(-1), 0
    while len(owner):
        # The few processes that still run after the first points draw many points at once.
        step = np.arange(drawn, drawn + max(1, 8192 // len(owner)), dtype=_U)[:, None] * _U(0x9E3779B97F4A7C15)
        drawn += len(step)
        points = mix(seed + step)
        times = time + np.cumsum(-np.log(_uniform(points)), axis=0) / (size * length)
        nth, process = np.nonzero(times <= until[owner])
        more = mix(points[nth, process] ^ _U(0xA0761D6478BD642F))
        component = ((more >> _U(32)) * _U(size)) >> _U(32)
        place = begin[process] + (more & _U(0xFFFFFFFF)).astype(np.float64) * 2.0 ** -32 * length[process]
        owned = place < weight[process]
        slot = owner[process] * size + component.astype(np.int64)
        np.minimum.at(flat, slot[owned], times[nth, process][owned])
        on = times[-1] <= until[owner]
        time = times[-1][on]
        owner, seed, begin, length, weight = (x[on] for x in (owner, seed, begin, length, weight))
