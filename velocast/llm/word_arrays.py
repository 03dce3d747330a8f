"""Hashes of words and word runs for whole Arrow batches at once.

Python never sees a single word: texts stay one byte array, and all words of a batch are cut and
hashed by array operations. Hashes have 64 bits and are the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time, so that the arrays stay in the processor's caches.
SLICE_BYTES = 1 << 20
_BASE = np.uint64(0xD1342543DE82EF95)
_BASE_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse, modulo 2^64."""
    return tuple(
        np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)])) for base in (_BASE, _BASE_INVERSE)
    )


def byte_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash's base and of its inverse."""
    return _powers(_room(n))


def byte_codes(separators: bytes) -> np.ndarray:
    """A 64-bit code per byte, equal for A-Z and a-z; 0 for separators."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


SPACES = bytes([32, *range(9, 14)])
#: Separates words at white space only.
BY_SPACE = byte_codes(SPACES)
#: Separates words at everything in ASCII but digits and letters.
BY_PUNCTUATION = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """The words of ``n_docs`` texts: where each starts and ends, and the text it is in."""

    n_docs: int
    doc: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash per word, or of its first ``prefix`` bytes."""
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        scale = _powers(_room(len(self.sums)))[1]
        return mix((self.sums[ends] - self.sums[self.starts]) * scale[self.starts])


def _room(n: int) -> int:
    return max(2 * SLICE_BYTES, 1 << (n - 1).bit_length())


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``SLICE_BYTES`` of text each; one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield at, end
        at = end


def cut_words(texts: pa.Array, codes: np.ndarray) -> Words:
    """Cuts ``texts`` (a slice of strings; null is empty) into words; no word spans two texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8, size, int(bounds[0])) if size else np.zeros(0, np.uint8)
    coded = codes[data]
    inside = np.concatenate([[False], coded != 0, [False]])
    firsts = (bounds - bounds[0])[:-1]
    start, end = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    start[firsts] = inside[1:][firsts]
    end[firsts] |= inside[:-1][firsts]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(coded * _powers(_room(size + 1))[0][:size], out=sums[1:])
    # A text without bytes starts where the next one does; the last of them owns the words there.
    return Words(len(texts), np.searchsorted(firsts, starts, "right") - 1, starts, ends, sums)
