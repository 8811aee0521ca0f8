"""Words and word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from functools import cache

import numpy as np

from ledgertrace.llm.encoding import ragged, text_buffers

_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False


def word_spans(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: a run of bytes other than ASCII white space, within one text.

    ``raw`` holds the texts end to end and ``at`` their offsets, as ``text_buffers`` returns them.
    """
    word = _WORD[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    edge[0] = edge[-1] = True
    edge[1:-1] |= word[1:] != word[:-1]
    bounds = np.flatnonzero(edge)
    keep = word[bounds[:-1]] if len(raw) else np.zeros(0, bool)
    return bounds[:-1][keep], bounds[1:][keep]


_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[:128] = [not chr(i).isalnum() for i in range(128)]


def bare_spans(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``word_spans`` up to ASCII punctuation: from the first letter, digit or other character
    of each word to the last before punctuation follows.  Words of punctuation alone are left out."""
    starts, ends = word_spans(raw, at)
    solid = np.flatnonzero(np.append(~_PUNCTUATION[raw], True))
    first = solid[np.searchsorted(solid, starts)]
    stops = np.flatnonzero(np.append(_PUNCTUATION[raw], True))
    last = np.minimum(stops[np.searchsorted(stops, first)], ends)
    keep = first < ends
    return first[keep], last[keep]


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled by the splitmix64 finalizer, a one-to-one function."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _bytes_table(fold_case: bool) -> np.ndarray:
    """A random-looking 64-bit value for each byte; with ``fold_case``, A-Z has those of a-z."""
    byte = np.arange(256, dtype=np.uint64)
    if fold_case:
        byte[65:91] += np.uint64(32)
    return mixed(byte * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019))


_BASE = 0x5851F42D4C957F2B  # odd, so that its powers have inverses modulo 2 ** 64
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, at least ``count`` of them."""
    if len(_powers.get(base, ())) < count:
        factors = np.full(max(count, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base]


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes wherever they lie."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_bytes_table(fold_case)[raw] * powers(_BASE, len(raw))[: len(raw)], out=total[1:])
    inverse = powers(pow(_BASE, -1, 1 << 64), len(raw) + 1)
    lengths = (ends - starts).astype(np.uint64)
    return mixed((total[ends] - total[starts]) * inverse[starts] + lengths * np.uint64(0x9E3779B97F4A7C15))


# Bytes that are hashed at once, which bounds the memory of a task: each takes about 40 more bytes meanwhile.
HASHED_BYTES = 500_000


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``span_hashes`` of ascending words, A-Z in lower case, a bounded part of the text at a time."""
    out, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        after = max(first + 1, int(np.searchsorted(ends, starts[first] + HASHED_BYTES, "right")))
        begin = starts[first]
        out[first:after] = span_hashes(raw[begin : ends[after - 1]], starts[first:after] - begin, ends[first:after] - begin, fold_case=True)
        first = after
    return out


def shingles(texts, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-word shingles of each text, in order, and the bounds of each text's.

    Words are lower-cased (A-Z only).  A text with fewer words has one shingle, all of its words; a
    text without words has none.
    """
    raw, at = text_buffers(texts)
    starts, ends = word_spans(raw, at)
    words = word_hashes(raw, starts, ends)
    first = np.searchsorted(starts, at)
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < size))
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = mixed(rolled + words[k : k + len(rolled)] + np.uint64(size))
    number = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.append(0, np.cumsum(number))
    out = np.zeros(int(bounds[-1]), np.uint64)
    long = np.flatnonzero(count >= size)
    out[ragged(bounds[long], number[long])] = rolled[ragged(first[long], number[long])]
    for i in short:
        value = np.zeros(1, np.uint64)
        for word in words[first[i] : first[i + 1]]:
            value = mixed(value + word + np.uint64(count[i]))
        out[bounds[i]] = value[0]
    return out, bounds
