"""Unicode properties of text as numpy arrays, one entry per character."""

from functools import lru_cache

import numpy as np

TABLE_SIZE = 0x20000  # later code points are rare ideographs: letters without case


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, ...]:
    characters = [chr(k) if not 0xD800 <= k < 0xE000 else " " for k in range(TABLE_SIZE)]
    lower = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in characters], np.uint32)
    return (lower, np.array([c.isalpha() for c in characters]), np.array([c.isdecimal() for c in characters]),
            np.array([c.isupper() for c in characters]))


def characters(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def lower(codes: np.ndarray) -> np.ndarray:
    return np.where(codes < TABLE_SIZE, _tables()[0][np.minimum(codes, TABLE_SIZE - 1)], codes)


def is_letter(codes: np.ndarray) -> np.ndarray:
    return _tables()[1][np.minimum(codes, TABLE_SIZE - 1)] | (codes >= TABLE_SIZE)


def is_digit(codes: np.ndarray) -> np.ndarray:
    return _tables()[2][np.minimum(codes, TABLE_SIZE - 1)]


def is_upper(codes: np.ndarray) -> np.ndarray:
    return _tables()[3][np.minimum(codes, TABLE_SIZE - 1)]
