"""64-bit hashes of the words of a text, computed on whole arrays of bytes."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK = 1 << 20

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# One random value per byte; A-Z share those of a-z.
VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
VALUES[ord("A"):ord("Z") + 1] = VALUES[ord("a"):ord("z") + 1]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def run_hashes(values: np.ndarray, solid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends) of the unbroken runs of ``solid`` symbols.

    A run's hash is a polynomial in its symbols' values, read off one running sum.
    """
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(12, len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, size)[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(INVERSE, size)[starts]), starts, ends


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word: runs without ASCII white space, with A-Z read as a-z."""
    codes = np.frombuffer(text, np.uint8)
    found = []
    while len(codes) > CHUNK:  # long texts in parts that end at white space
        gaps = np.flatnonzero(SPACES[codes[:CHUNK]])
        if not gaps.size:
            gaps = np.flatnonzero(SPACES[codes])[:1]
        if not gaps.size:
            break
        found.append(run_hashes(VALUES[codes[:gaps[-1]]], ~SPACES[codes[:gaps[-1]]])[0])
        codes = codes[gaps[-1] + 1:]
    found.append(run_hashes(VALUES[codes], ~SPACES[codes])[0])
    return np.concatenate(found)


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """A hash per run of ``length`` successive words; a shorter text is one run, none if empty."""
    if not len(words):
        return words
    runs = max(1, len(words) - length + 1)
    total = np.zeros(runs, np.uint64)
    for k in range(min(length, len(words))):
        total = mixed(total + words[k:k + runs]) * np.uint64(BASE)
    return mixed(total)


def texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8; null counts as empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""
