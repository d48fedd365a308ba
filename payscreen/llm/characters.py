"""Many texts as one array of characters, for array arithmetic instead of loops over words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Characters handled at once.  A longer text still goes through whole, alone.
CHUNK = 2_000_000


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@dataclass
class Words:
    """Runs of letters in some texts, lower-cased.

    ``codes`` holds all characters, with 0 for everything that is no letter;
    ``start`` and ``end`` bound each word in it, ``text`` numbers its text.
    ``raw`` holds the characters before that, ``first`` the start of each text.
    """

    codes: np.ndarray
    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray


def _lower(text: str) -> str:
    """Lower case with as many characters as before."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def words_of(texts: Sequence[str | None]) -> Words:
    low = [_lower(text or "") for text in texts]
    raw = np.frombuffer(("\0" + "\0".join(low) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.cumsum([1] + [len(text) + 1 for text in low])[:-1] if low else np.zeros(0, np.int64)
    inside = letters()[raw]
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    text = np.searchsorted(first, start, side="right") - 1
    return Words(np.where(inside, raw, 0).astype(np.uint64), raw, start, end, text, first)


def chunks(texts: Sequence[str | None]) -> Iterator[slice]:
    """Slices of ``texts`` with about CHUNK characters each."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def sums(values: np.ndarray, start: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Sums of rows of ``values`` for ``count`` groups; ``groups`` is ascending, one entry per row."""
    out = np.zeros((count, *values.shape[1:]), values.dtype)
    if len(values):
        out[groups[start]] = np.add.reduceat(values, start, axis=0)
    return out


def runs(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal entries begins."""
    return np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, np.int64)
