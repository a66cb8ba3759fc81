"""64-bit prints of words and windows, computed for many texts at once.

Texts are handled as UTF-8 bytes. A print is a polynomial hash modulo 2^64;
prefix sums give the print of any stretch in constant time, so all windows of
a text cost a few array operations. Equal stretches always have equal prints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
#: Bytes handled in one go: small enough for the arrays to stay in cache.
BLOCK_BYTES = 1 << 18


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.full(1 << bits, base, U64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> U64(32))
    values = values * U64(0xD6E8FEB86659FD93)
    return values ^ (values >> U64(32))


def symbol_values(seed: int = 7) -> np.ndarray:
    """One random 64-bit value for each byte."""
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=U64) | U64(1)


class Stretches:
    """Prints of stretches of one sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        power, self._inverse = _powers(max(18, n.bit_length()))
        self._sums = np.zeros(n + 1, U64)
        np.cumsum(symbols * power[:n], out=self._sums[1:])

    def prints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def _word_table(is_word: Sequence[bool], fold_case: bool) -> np.ndarray:
    values = symbol_values()
    if fold_case:
        values[65:91] = values[97:123]
    values[~np.array(is_word)] = 0
    return values


_BLANKS = {32, *range(9, 14)}
#: Words end at blanks; case counts.
BLANK_SEPARATED = _word_table([b not in _BLANKS for b in range(256)], fold_case=False)
#: Words end at blanks; A-Z equal a-z.
BLANK_SEPARATED_FOLDED = _word_table([b not in _BLANKS for b in range(256)], fold_case=True)
#: Words are runs of letters A-Z (either case), digits and non-ASCII characters.
ALPHANUMERIC_FOLDED = _word_table(
    [48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)], fold_case=True
)


class Words:
    """Words of a block of texts: byte range in ``data``, print and text index."""

    def __init__(self, texts: Sequence[bytes], table: np.ndarray) -> None:
        self.data = b" ".join(texts) + b" "
        symbols = table[np.frombuffer(self.data, np.uint8)]
        inside = np.zeros(len(symbols) + 1, np.int8)
        inside[1:] = symbols != 0
        edges = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.prints = Stretches(symbols).prints(self.starts, self.ends)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        #: Words before each text; text k has words bounds[k] to bounds[k + 1].
        self.bounds = np.searchsorted(self.starts, begins)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))


def blocks(texts: Sequence[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes; no text is split."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, k
            start, size = k, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def utf8(column) -> list[bytes]:
    """The texts of an Arrow string column as bytes, NULL as empty."""
    return [t or b"" for t in column.cast("binary").to_pylist()]
