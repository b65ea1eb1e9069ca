"""Sets of word shingles of whole texts, as sorted 64-bit hashes.

Words are what stands between ASCII white space, with A to Z lower-cased. A
text's shingles are its runs of a fixed number of words; a shorter text is one
shingle by itself, and one without words has none.
"""

from __future__ import annotations

import re

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_SPACE = re.compile(rb"[ \t\n\r\x0b\x0c]")
#: Bytes hashed at a time.
_CHUNK = 1 << 18
_POWERS = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, _CHUNK), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * _CHUNK:
            _POWERS[base] = have
    return have[:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_words(data: bytes) -> np.ndarray:
    points = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, _IS_SPACE[points], True]))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(points)), out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(points) + 1)[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of the text, in order."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    parts, at = [], 0
    while at < len(data):
        cut = _SPACE.search(data, at + _CHUNK)
        end = cut.start() if cut else len(data)
        parts.append(_hash_words(data[at:end]))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` words, as sorted hashes."""
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    value = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        value = _mix(value * _BASE + hashes[k : k + len(value)])
    return np.unique(value)
