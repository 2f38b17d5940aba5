"""64-bit hashes of words and word shingles, for whole Arrow batches at a time.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from camwatch.llm.common import flat_text, row_slices

SLICE_BYTES = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64

_random = np.random.Generator(np.random.PCG64(20240601))
_BYTE = _random.integers(0, 2**64, 256, dtype=_U)
_PLACE = _random.integers(0, 2**64, 64, dtype=_U) | _U(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: list[np.ndarray] = [np.ones(1, _U), np.ones(1, _U)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's first ``n`` powers modulo 2**64, and their inverses."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, _U)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = h ^ (h >> _U(30))
    h = h * _U(0xBF58476D1CE4E5B9)
    h = h ^ (h >> _U(27))
    h = h * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def prefix_sums(body: np.ndarray) -> np.ndarray:
    """Sums S with which bytes [a, b) hash to (S[b] - S[a]) * inverse_power[a]."""
    sums = np.zeros(len(body) + 1, _U)
    np.cumsum(_BYTE[body] * powers(len(body) + 1)[0][:len(body)], out=sums[1:])
    return sums


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of rows: the first row's number, all words' hashes, and the rows' bounds in them."""
    body, bounds = flat_text(column)
    for first, end in row_slices(bounds, SLICE_BYTES):
        text, cuts = LOWER[body[bounds[first]:bounds[end]]], bounds[first:end + 1] - bounds[first]
        word = np.zeros(len(text) + 1, bool)
        word[:-1] = ~SPACE[text]
        edge = np.zeros(len(text) + 1, bool)
        edge[cuts] = True
        before = np.zeros(len(text) + 1, bool)
        before[1:] = word[:-1]
        starts = np.flatnonzero(word & (~before | edge))
        ends = np.flatnonzero(before & (~word | edge))
        sums, inverse = prefix_sums(text), powers(len(text) + 1)[1]
        yield first, mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, cuts)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct hashes of ``words`` successive words.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    for _, hashes, bounds in word_hashes(column):
        full = max(0, len(hashes) - words + 1)
        shingles = mix(sum((hashes[j:j + full] * _PLACE[j] for j in range(words)), np.zeros(full, _U)))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= words:
                row = np.sort(shingles[a:b - words + 1])
                yield row[np.concatenate(([True], row[1:] != row[:-1]))]
            elif b > a:
                short = (hashes[a:b] * _PLACE[:b - a]).sum(dtype=_U) + _U(b - a)
                yield mix(np.array([short], _U))
            else:
                yield np.zeros(0, _U)
