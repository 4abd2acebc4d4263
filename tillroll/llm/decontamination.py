"""Find benchmark questions and answers inside training documents.

Items and documents are brought to one form: ASCII letters in lower case,
words separated by single spaces.  A *window* is ``width`` consecutive words of
an item (an item with fewer words is one window), and every document word
inside an occurrence of a window is *hit*.

One Aho-Corasick automaton holds a short piece of each item every few words,
placed so that any window contains a whole piece.  A document is scanned once;
where a piece occurs, the match is extended word by word to both sides, and it
counts if it spans a window.  The automaton therefore grows with the items'
length, not with the number of windows.  Word positions are mapped back to
character offsets of the original text.

Benchmarks are read in blocks of at most ``block_chars`` characters; a larger
set takes several automata, each of bounded size, over the same pass.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH = 13
BLOCK_CHARS = 8_000_000

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: The same on UTF-8 bytes after lower-casing: every other byte becomes a space.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, ASCII letters in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split() if text else []


class ItemScanner:
    """An automaton over items, and the items' words to extend its matches."""

    def __init__(self, items: list[tuple[str, str]], width: int = WIDTH) -> None:
        self.items = [(key, words) for key, text in items if (words := plain_words(text))]
        self.width = width
        pieces = defaultdict(list)
        for i, (_, words) in enumerate(self.items):
            step = (min(width, len(words)) + 1) // 2
            for at in range(0, len(words) - step + 1, step):
                pieces[b" ".join(words[at:at + step])].append((i, at))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(f" {piece.decode('latin-1')} ", places)
        if pieces:
            self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of ``words`` that repeat a window or more, and the items they come from."""
        ranges: set[tuple[int, int]] = set()
        found: set[str] = set()
        if not words or not self.items:
            return [], found
        line = b" %b " % b" ".join(words)
        gaps = None
        done: dict[tuple[int, int], int] = {}
        for end, places in self.automaton.iter(line.decode("latin-1")):
            if gaps is None:
                gaps = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
            after = int(np.searchsorted(gaps, end))  # words before the piece's last space
            for i, at in places:
                key, item = self.items[i]
                need = min(self.width, len(item))
                low = after - (need + 1) // 2
                shift = low - at
                if done.get((i, shift), -1) > low:
                    continue  # inside a match that was extended before
                high = after
                a, b = at, high - shift
                while a > 0 and low > 0 and item[a - 1] == words[low - 1]:
                    a, low = a - 1, low - 1
                while b < len(item) and high < len(words) and item[b] == words[high]:
                    b, high = b + 1, high + 1
                done[i, shift] = high
                if high - low >= need:
                    ranges.add((low, high))
                    found.add(key)
        return merge_ranges(ranges), found


def merge_ranges(ranges) -> list[tuple[int, int]]:
    """Union of half-open ranges, in order; touching ranges become one."""
    out: list[tuple[int, int]] = []
    for low, high in sorted(ranges):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], high))
        else:
            out.append((low, high))
    return out


def char_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in ``text`` of ranges of its words."""
    if not ranges:
        return []
    words = [m.span() for m in WORD.finditer(text)]
    return [(words[low][0], words[high - 1][1]) for low, high in ranges]


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str,
                 block_chars: int) -> Iterator[list[tuple[str, str]]]:
    block: list[tuple[str, str]] = []
    size = 0
    items = benchmark.where(F.col(text_col).isNotNull() & F.col(item_col).isNotNull())
    for row in items.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        if block and size + len(row[1]) > block_chars:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1])
    if block:
        yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       width: int = WIDTH, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add a struct ``overlap`` to every document.

    Its fields: ``n_words``; ``n_hit``, the words inside occurrences of item
    windows; ``items``, the ids of the items found, as sorted strings; and
    ``spans``, the hit passages as ``(start, end)`` character offsets of the
    original text.  Documents are read once and nothing is shuffled.

    Null and empty texts have no words and hit nothing.  Items without words
    or without an id are ignored; repeated items and ids count once.  An empty
    benchmark leaves every document clean.  Other columns pass through.
    """
    spark = docs.sparkSession
    blocks = [spark.sparkContext.broadcast(b)
              for b in _item_blocks(benchmark, item_col, item_text_col, block_chars)]
    scanners: dict[int, ItemScanner] = {}

    @F.pandas_udf("n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>")
    def overlap(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for i, block in enumerate(blocks):
            if i not in scanners:
                scanners[i] = ItemScanner(block.value, width)
        for texts in batches:
            rows = []
            for text in texts:
                words = plain_words(text)
                ranges: list[tuple[int, int]] = []
                items: set[str] = set()
                for scanner in scanners.values():
                    more, found = scanner.scan(words)
                    ranges += more
                    items |= found
                ranges = merge_ranges(ranges)
                rows.append((len(words), sum(b - a for a, b in ranges), sorted(items),
                             [{"start": a, "end": b} for a, b in char_spans(text, ranges)]))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return docs.withColumn("overlap", overlap(F.col(text_col)))


def contaminated(overlap: str = "overlap", one_in: int = 20):
    """A document is contaminated if at least one word in ``one_in`` is hit."""
    hit, words = F.col(f"{overlap}.n_hit"), F.col(f"{overlap}.n_words")
    return (hit > 0) & (hit * one_in >= words)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder: its words, hit words, items found and verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_contamination(docs, benchmark).select(
        "doc_id", "overlap.n_words", "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"), "overlap.spans")
