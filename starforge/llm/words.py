"""Word and word-sequence hashes of whole Arrow string columns.

A text is cut into words by a byte table: bytes with the value 0 separate
words, all others belong to one. UTF-8 sequences stay whole as long as the
table treats every byte from 0x80 alike. Hashes are polynomials modulo 2**64
over per-byte random values, so a prefix sum yields the hash of any word, and
a second one over the words yields the hash of any sequence of words. Such
hashes collide on some patterned words of 1024 bytes, so long words get a
cryptographic hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 19
LONG_WORD = 512
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse."""
    if count <= len(_UP):
        return _UP[:count], _DOWN[:count]
    return _powers(_BASE, count), _powers(pow(_BASE, -1, 1 << 64), count)


def byte_table(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """Random value per byte, 0 for separators; A-Z equal a-z if `fold_case`."""
    table = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[list(separators)] = 0
    return table


def text_blocks(column: pa.Array, limit: int = _BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets) of runs of rows of about `limit` bytes.

    A text longer than the limit makes a run of its own; a null reads as ''.
    """
    texts = column.cast(pa.large_string()).fill_null("")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of a run of texts: those of text i are first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def prefix_sums(self) -> np.ndarray:
        """Sums from which `spans` takes the hashes of word sequences."""
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * powers(len(self.hashes))[0], out=sums[1:])
        return sums


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Locate and hash the words of the texts that `offsets` delimit in `data`.

    A word also ends at each position in `cuts`, and the next one begins there.
    """
    edges = offsets if cuts is None else np.concatenate([offsets, cuts])
    inside = (table != 0)[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    before[edges] = False
    after[edges] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        origin = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, origin + _BLOCK, "right")))
        part = data[origin : ends[high - 1]]
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * up[:-1], out=sums[1:])
        a, b = starts[low:high] - origin, ends[low:high] - origin
        hashes[low:high] = (sums[b] - sums[a]) * down[a]
        low = high
    hashes = mix(hashes)
    long = np.flatnonzero(ends - starts >= LONG_WORD)
    if len(long):
        alike = np.unique(table, return_inverse=True)[1].astype(np.uint8)  # equal for bytes that the table treats alike
        for i in long:
            digest = hashlib.blake2b(alike[data[starts[i] : ends[i]]].tobytes(), digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def spans(sums: np.ndarray, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hashes of the sequences of `length` words that begin at words `at`."""
    down = powers(len(sums))[1]
    return mix((sums[at + length] - sums[at]) * down[at] + np.asarray(length, np.uint64))
