"""Words of a text as NumPy arrays of 64-bit hashes, without a Python object per word.

A text is handled as UTF-8 bytes.  A word is a run of bytes that a 256-entry
table marks as word bytes; its hash is a polynomial over its bytes, read off
running sums, so the cost is a few array passes per text however many words
it has.  Texts beyond ``BLOCK`` bytes are hashed block by block, which bounds
the memory to a small multiple of a block plus eight bytes a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

BLOCK = 1 << 20
#: Bytes of short texts that are read at once.
JOINED = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _tables:
        _tables["up"], _tables["down"] = _powers(_BASE), _powers(_BASE_INVERSE)
    return _tables["up"], _tables["down"]


#: Bytes of words separated by ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(raw: np.ndarray, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the words of ``raw``."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = table[raw]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span; spans are in order and may overlap.

    Equal spans get equal hashes wherever they stand, in this or another text.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    if len(raw) <= BLOCK // 2:
        return _block_hashes(raw, starts, ends)
    out = np.zeros(len(starts), dtype=np.uint64)
    wide = ends - starts > BLOCK // 2
    for i in np.flatnonzero(wide):
        digest = hashlib.blake2b(raw[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    rest = np.flatnonzero(~wide)
    at = 0
    while at < len(rest):
        low = starts[rest[at]]
        stop = at + max(1, int(np.searchsorted(ends[rest[at:]], low + BLOCK, side="right")))
        part = rest[at:stop]
        out[part] = _block_hashes(raw[low:low + BLOCK], starts[part] - low, ends[part] - low)
        at = stop
    return out


def _block_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_tables()
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def joined_texts(ids: pd.Series, texts: pd.Series) -> Iterator[tuple[Callable, bytes]]:
    """Join texts, each from a line of its own, so that many short ones are read in a few array passes.

    Each result holds about ``JOINED`` bytes, or one longer text, with a
    function that turns line numbers in it into ids and line numbers of texts.
    """
    def joined(start: int, stop: int) -> tuple[Callable, bytes]:
        first = np.cumsum([0, *(text.count(b"\n") + 1 for text in found[start:stop])])

        def place(lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            owner = np.searchsorted(first, lines, side="right") - 1
            return own[start:stop][owner], lines - first[owner]

        return place, b"\n".join(found[start:stop])

    own, found = ids.to_numpy(), [text or b"" for text in texts]
    start, size = 0, 0
    for at, text in enumerate(found):
        if size and size + len(text) > JOINED:
            yield joined(start, at)
            start, size = at, 0
        size += len(text) + 1
    if found:
        yield joined(start, len(found))


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words; of all words together where there are fewer."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k:len(words) - width + 1 + k]
    return mix(total)


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word runs, ASCII letters in lower case."""
    if not text:
        return np.zeros(0, dtype=np.uint64)
    raw = np.frombuffer(text.translate(LOWER), dtype=np.uint8)
    return np.unique(sequence_hashes(span_hashes(raw, *word_spans(raw)), width))
