"""Words of many texts as 64-bit hashes, computed on whole byte buffers.

A word is a run of bytes other than the ASCII spaces (0x20, 0x09-0x0D). Its
hash is a polynomial over its bytes, read off one running sum, so a batch of
texts costs a few array passes and no Python object per word. Equal words have
equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

SLICE = 1 << 19
BATCH_BYTES = 6 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over the whole word."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[0] = 1
    return np.cumprod(out, dtype=_U)


_UP, _DOWN = _powers(_BASE, SLICE + 1), _powers(_INVERSE, SLICE + 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the byte spans [start, end) of ``data``."""
    up, down = (_UP, _DOWN) if len(data) <= SLICE else (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    sums = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum((_LOWER if lower else _BYTES)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def spaces(data: np.ndarray) -> np.ndarray:
    """Whether each byte is an ASCII space."""
    return _SPACE[data]


def slices(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about SLICE bytes that end after a space, so that no word is cut."""
    at = 0
    while at < len(data):
        end = min(at + SLICE, len(data))
        if end < len(data):
            back = np.flatnonzero(_SPACE[data[max(at, end - 4096) : end]])
            if len(back):
                end = max(at, end - 4096) + int(back[-1]) + 1
            else:
                while end < len(data) and not _SPACE[data[end - 1]]:
                    end += 1
        yield at, end
        at = end


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of ``data``."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True])).view(np.int8)))
    return edges[::2], edges[1::2]


def text_words(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the bounds of each text's words.

    Text i has the words ``hashes[bounds[i]:bounds[i + 1]]``; a null text has none.
    ``lower`` folds A-Z only.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(parts), dtype=np.uint8)
    hashes, places = [np.zeros(0, dtype=_U)], [np.zeros(0, dtype=np.int64)]
    for at, end in slices(data):
        starts, ends = word_spans(data[at:end])
        hashes.append(span_hashes(data[at:end], starts, ends, lower))
        places.append(starts + at)
    begins = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), begins)


def windows(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``n`` consecutive words of one text: hash, text number, first word's place."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(words) < n:
        return np.zeros(0, dtype=_U), owner[:0], owner[:0]
    last = len(words) - n + 1
    rolled = np.zeros(last, dtype=_U)
    for k in range(n):
        rolled = rolled * _U(_BASE) + words[k : k + last]
    at = np.flatnonzero(owner[:last] == owner[n - 1 :])
    return mix(rolled[at]), owner[at], at


def pieces(frames: Iterator[pd.DataFrame], column: str = "text", size: int = BATCH_BYTES) -> Iterator[pd.DataFrame]:
    """The rows again, in frames of about ``size`` characters (one row at least), which bounds memory."""
    for frame in frames:
        if len(frame):
            filled = frame[column].fillna("").str.len().cumsum().to_numpy() // size
            for _, part in frame.groupby(filled, sort=True):
                yield part
