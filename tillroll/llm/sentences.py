"""Words and sentences of many texts as arrays, for word-level models that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillroll.llm.wordhash import span_hashes, word_spans

#: Letters in UTF-8 after lower-casing; every character beyond ASCII counts as one.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[97:123] = True
LETTERS[128:] = True
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?\n\x00")] = True

#: Texts are worked on together up to about this many characters.
GROUP_CHARS = 1_000_000


class Words(NamedTuple):
    """Words of a group of texts: byte spans, and the sentence and text each word is in."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sentence: np.ndarray
    text: np.ndarray


def read_words(texts: list[str]) -> Words:
    """All words of ``texts``, in order.  Sentences end at full stops, marks and line breaks."""
    parts = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b"\x00".join(parts), dtype=np.uint8)
    starts, ends = word_spans(raw, LETTERS)
    stops = np.flatnonzero(_ENDS[raw])
    limits = np.cumsum([len(p) + 1 for p in parts])
    closed = np.searchsorted(stops, starts)
    sentence = np.cumsum(np.diff(closed, prepend=closed[:1]) != 0) if len(starts) else closed
    return Words(raw, starts, ends, sentence, np.searchsorted(limits, starts, side="right"))


def affix_features(words: Words, prefixes: tuple[int, ...], suffixes: tuple[int, ...], bits: int) -> np.ndarray:
    """Hashed features per word: the word, and its first and last bytes; one column each."""
    spans = [(words.starts, words.ends)]
    spans += [(words.starts, np.minimum(words.ends, words.starts + n)) for n in prefixes]
    spans += [(np.maximum(words.starts, words.ends - n), words.ends) for n in suffixes]
    out = np.empty((len(words.starts), len(spans)), dtype=np.int64)
    for k, (starts, ends) in enumerate(spans):
        keys = (span_hashes(words.raw, starts, ends) + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
        out[:, k] = keys >> np.uint64(64 - bits)
    return out


def groups(texts, chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``chars`` characters; null becomes empty."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group
