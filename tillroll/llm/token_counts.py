"""Exact token counts of texts of any length under a byte-level BPE tokenizer.

A document beyond ``chunk_chars`` is encoded in overlapping chunks with
offsets.  Two neighbouring chunks are joined at a position where both start a
new *piece* (the tokenizer's split before merging): merging never crosses a
piece, and splitting runs from left to right without memory, so from a common
piece start on both chunks go on alike.  Starts near the left chunk's end are
not trusted, because what follows could still change them.  If the overlap
has no common start, it is widened until it has one, in the end to the rest of
the text.  Counts therefore equal those of encoding the whole text at once,
while memory stays near one chunk.

Shorter documents are cut before spaces.  A space that doesn't stand between
other white space always starts a piece, so each distinct stretch of text up
to the next such space is encoded once per task and its count remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
KNOWN_STRETCHES = 1_000_000

#: A space with white space on both sides may stand inside a piece.
_INNER_SPACE = re.compile(r" (?<=\s )(?=\s)")


def load_tokenizer(definition: bytes) -> Tokenizer:
    """The tokenizer of a definition file's bytes, without truncation or padding."""
    config = json.loads(definition)
    split = config.get("pre_tokenizer") or {}
    if (config.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True)
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])
                   for t in config.get("added_tokens", []))):
        raise ValueError("piece starts are proven for plain byte-level BPE tokenizers only")
    tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TokenCounter:
    """Counts tokens of texts; see the module's notes on why the counts are exact."""

    def __init__(self, tokenizer: Tokenizer, chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> None:
        self.tokenizer = tokenizer
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        added = tokenizer.get_added_tokens_decoder().values()
        #: Text cut off further away than this doesn't change where a piece starts.
        self.margin = 8 + max((len(t.content) for t in added), default=0)
        self.known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(text) > self.chunk_chars:
            return self._count_chunks(text)
        return self._count_stretches(text)

    def _count_chunks(self, text: str) -> int:
        total, start, end = 0, 0, self.chunk_chars
        left = self._piece_starts(text, start, end)
        while end < len(text):
            low = end - self.overlap_chars
            reach = low + self.chunk_chars
            right = self._piece_starts(text, low, reach)
            while not len(common := np.intersect1d(left[left <= end - self.margin], right)):
                end += end - low  # widen the overlap
                left = self._piece_starts(text, start, end)
                if end >= len(text):
                    return total + len(left)
                if reach < end + self.chunk_chars // 2:
                    reach = end + self.chunk_chars
                    right = self._piece_starts(text, low, reach)
            start = common[-1]
            total += int(np.count_nonzero(left < start))
            left, end = right[right >= start], reach
        return total + len(left)

    def _piece_starts(self, text: str, low: int, high: int) -> np.ndarray:
        """For each token of ``text[low:high]``, where in ``text`` its piece starts."""
        encoding = self.tokenizer.encode(text[low:high], add_special_tokens=False)
        pieces = np.array(encoding.word_ids, dtype=np.int64)
        starts = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2)[:, 0] + low
        first = np.flatnonzero(np.diff(pieces, prepend=-1))
        return np.repeat(starts[first], np.diff(first, append=len(pieces)))

    def _count_stretches(self, text: str) -> int:
        if _INNER_SPACE.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        first, *rest = text.split(" ")
        known = self.known
        if new := [s for s in set(rest) if s not in known]:
            if len(known) > KNOWN_STRETCHES:
                known.clear()
                new = list(set(rest))
            counted = self.tokenizer.encode_batch_fast([f" {s}" for s in new], add_special_tokens=False)
            known.update(zip(new, map(len, counted), strict=True))
        head = len(self.tokenizer.encode(first, add_special_tokens=False)) if first else 0
        return head + sum(map(known.__getitem__, rest))


def with_token_counts(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                      chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Add ``n_tokens``, the exact number of tokens of each whole text.

    Begin, end or padding tokens are not added; special strings inside a text
    count as the tokenizer's default has it.  Null and empty texts have none.
    The definition file (a few MB) is read on the driver and shipped to tasks.
    """
    with open(tokenizer_path, "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        counter = TokenCounter(load_tokenizer(definition.value), chunk_chars, overlap_chars)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    return docs.withColumn("n_tokens", count(F.coalesce(F.col(text_col), F.lit(""))))


def token_counts(spark: SparkSession, folder: str, limit: int = 1024,
                 tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_token_counts(docs, path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
