"""Texts as numpy arrays: words, shingles and rolling hashes of many documents at once.

Documents arrive from Spark as Arrow batches.  :func:`text_blocks` cuts each batch into blocks of
whole documents of a few megabytes, so that the arrays made from a block stay small and no loop
runs over single documents.  A word is a run of bytes other than ASCII white space (space and 9 to
13); the letters A-Z count as a-z.  Hashes have 64 bits, so among ten million different words a
collision has a chance of about one in 400,000.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document forms a block of its own.
BLOCK_BYTES = 1 << 21

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 1)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Each byte, or its small letter.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers = [np.ones(1, _U), np.ones(1, _U)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads any change over all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers_of(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse; kept while blocks are of usual size."""
    if len(_powers[0]) >= n:
        return _powers[0][:n], _powers[1][:n]
    size = max(n, 2 * BLOCK_BYTES)
    made = []
    for base in (_BASE, _INVERSE):
        out = np.full(size, base, _U)
        out[0] = 1
        made.append(np.multiply.accumulate(out))
    if n <= 2 * BLOCK_BYTES:
        _powers[:] = made
    return made[0][:n], made[1][:n]


class ByteRuns:
    """Hashes of runs of bytes; equal runs have equal hashes."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers_of(len(data) + 1)
        self._sums = _prefix_sums(data, up)

    def windows(self, width: int) -> np.ndarray:
        """The hash of each run of ``width`` bytes."""
        if len(self._sums) <= width:
            return np.zeros(0, _U)
        out = self._sums[width:] - self._sums[:-width]
        out *= self._down[:len(out)]
        return mix(out)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of the bytes from each start up to its end."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(_U))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[:done - width], values[width - done:]) if done < width else values


def _prefix_sums(data: np.ndarray, up: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, _U)
    np.multiply(up[:len(data)], data, out=sums[1:])
    return np.cumsum(sums, out=sums)


@dataclass
class TextBlock:
    """Texts whose UTF-8 bytes lie back to back in ``data``, cut at ``offsets``."""

    data: np.ndarray
    offsets: np.ndarray
    #: For each byte, whether it separates words.
    separators = _IS_SPACE

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        space = self.separators[self.data]
        begins, ends = np.ones(len(space), bool), np.ones(len(space), bool)
        begins[1:], ends[:-1] = space[:-1], space[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        begins[self.offsets[:-1][filled]] = True
        ends[self.offsets[1:][filled] - 1] = True
        np.logical_not(space, out=space)
        return np.flatnonzero(begins & space), np.flatnonzero(ends & space) + 1

    @property
    def word_starts(self) -> np.ndarray:
        return self._bounds[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._bounds[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Where each document's words begin among all words, and the end of the last."""
        return np.searchsorted(self.word_starts, self.offsets)

    @cached_property
    def words(self) -> np.ndarray:
        """The hash of each word."""
        starts, ends = self._bounds
        up, down = _powers_of(len(self.data) + 1)
        sums = _prefix_sums(LOWER[self.data], up)
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, offsets) of each document's runs of ``width`` words.

        A document with fewer words, but at least one, has one shingle of all its words.
        """
        words, cuts = self.words, self.word_offsets
        counts = np.diff(cuts)
        whole = np.zeros(len(words) + width, _U)
        for i in range(width):  # beyond the last word, zeros
            whole[:len(words)] += np.append(words[i:], np.zeros(min(i, len(words)), _U)) * _U(2 * i + 3) ** _U(7)
        short = np.flatnonzero((counts > 0) & (counts < width))
        for k in short:
            own = words[cuts[k]:cuts[k + 1]]
            whole[cuts[k]] = (own * (np.arange(len(own), dtype=_U) * _U(2) + _U(3)) ** _U(7)).sum(dtype=_U)
        kept = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        offsets = np.concatenate([[0], np.cumsum(kept)])
        at = np.arange(offsets[-1]) + np.repeat(cuts[:-1] - offsets[:-1], kept)
        return mix(whole[at]), offsets


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a column of texts without nulls."""
    column = column.cast(pa.large_string())
    _, cuts, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    cuts = np.frombuffer(cuts, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[cuts[0]:cuts[-1]], cuts - cuts[0]


def batch_blocks(batches: Iterable[pa.RecordBatch], texts: int = 1, limit: int = BLOCK_BYTES,
                 ) -> Iterator[tuple[pa.RecordBatch, list[TextBlock]]]:
    """Slices of batches whose last ``texts`` columns, texts without nulls, have about ``limit`` bytes."""
    for batch in batches:
        flat = [_flat(column) for column in batch.columns[-texts:]]
        cuts, first = sum(offsets for _, offsets in flat), 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(cuts, cuts[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first), [
                TextBlock(data[o[first]:o[last]], o[first:last + 1] - o[first]) for data, o in flat]
            first = last


def text_blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, TextBlock]]:
    """(document ids, texts) in blocks, from batches with an integer id and a text, neither null."""
    for rows, (block,) in batch_blocks(batches, 1, limit):
        yield rows.column(0).to_numpy(), block
