"""Byte-pair token ids of whole texts in linear time, and the way back.

A text is cut into pieces by the vocabulary's split pattern, and each piece
becomes the tokens that merging its bytes, lowest rank first, would leave.
Instead of merging, an Aho-Corasick automaton over all tokens (bytes read as
Latin-1 characters) finds the longest token starting at every byte.  A walk
from the left takes the longest token that may follow the one before, and steps
back to shorter ones at a dead end.

Two tokens may stand side by side if merging their joined bytes gives these two
again.  A chain of such tokens is the one encoding of the bytes it covers, so a
position that once proved a dead end stays one, and every position is left at
most once.  Answers for pairs and whole words are remembered.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space; Python's own ``\s`` also holds four control characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that no piece crosses: a word with the space before it, or white space.
_STRETCH = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_CUT = re.compile(rf"(?<=[^{_SPACE}]) ")

PART_CHARS = 1_000_000
REMEMBERED = 200_000
REMEMBERED_CHARS = 64
SHORT_PIECE = 1_000
SLICE_ROWS = 500


def read_ranks(definition: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: base64 of the bytes, a space and the rank on each line."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())}
    if missing := [b for b in range(256) if bytes([b]) not in ranks]:
        raise ValueError(f"the vocabulary lacks single bytes, such as {missing[0]}")
    return ranks


class BytePairEncoder:
    """Encodes texts as token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern)
        self.by_space = pattern == PATTERN
        #: Tokens are stored backwards, so a match that ends somewhere is a token that starts there.
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token[::-1].decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.neighbours: dict[int, bool] = {}
        self.prefixes: dict[int, int] = {}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if not self.by_space:
            return b"".join(self._of_piece(m[0]) for m in self.pieces.finditer(text))
        return b"".join(map(self._encode_part, _parts(text)))

    def _encode_part(self, text: str) -> bytes:
        stretches = _STRETCH.findall(text)
        return b"".join([self.known.get(s) or self._of_stretch(s) for s in stretches])

    def _of_stretch(self, stretch: str) -> bytes:
        ids = b"".join([self.known.get(piece) or self._of_piece(piece) for piece in self.pieces.findall(stretch)])
        if len(stretch) <= REMEMBERED_CHARS:
            self.known[stretch] = ids
        return ids

    def _of_piece(self, piece: str) -> bytes:
        raw = piece.encode("utf-8")
        whole = self.ranks.get(raw)
        found = self._tokens_of(raw) if whole is None else (whole,)
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(piece) <= REMEMBERED_CHARS:
            self.known[piece] = ids
        return ids

    def _tokens_of(self, raw: bytes) -> array:
        size, tokens, neighbours = len(raw), self.tokens, self.neighbours
        longest = self._longest_tokens(raw)
        dead: set[int] = set()
        path = array("q")
        at, last, token = 0, -1, longest[size - 1]
        while True:
            while token >= 0:
                end = at + len(tokens[token])
                if end not in dead:
                    if last < 0:
                        break
                    fits = neighbours.get(last << 32 | token)
                    if self._may_follow(last, token) if fits is None else fits:
                        break
                token = self._shorter(token)
            if token >= 0:
                path.append(token)
                if end == size:
                    return path
                at, last, token = end, token, longest[size - 1 - end]
            else:
                dead.add(at)
                last = path.pop()
                at -= len(tokens[last])
                token, last = self._shorter(last), path[-1] if path else -1

    def _longest_tokens(self, raw: bytes) -> dict[int, int] | array:
        """The longest token starting at each byte, by the byte's distance from the end."""
        found = self.automaton.iter(raw[::-1].decode("latin-1"))
        if len(raw) <= SHORT_PIECE:
            return dict(reversed(list(found)))  # of tokens starting at one byte, the longest is reported first
        longest = array("q", [-1]) * len(raw)
        for end, token in found:
            if longest[end] < 0:
                longest[end] = token
        return longest

    def _shorter(self, token: int) -> int:
        """The longest token that ``token`` starts with, other than itself; -1 if there is none."""
        if (found := self.prefixes.get(token)) is None:
            raw = self.tokens[token]
            found = next((self.ranks[raw[:n]] for n in range(len(raw) - 1, 0, -1) if raw[:n] in self.ranks), -1)
            self.prefixes[token] = found
        return found

    def _may_follow(self, left: int, right: int) -> bool:
        if len(self.neighbours) > REMEMBERED:
            self.neighbours.clear()
        pair = [self.tokens[left], self.tokens[right]]
        found = self.neighbours[left << 32 | right] = merge_bytes(b"".join(pair), self.ranks) == pair
        return found


@lru_cache(maxsize=1)
def _encoder(definition: bytes, pattern: str) -> BytePairEncoder:
    """The encoder of a rank file; a Python worker keeps it, with all it remembers, from task to task."""
    return BytePairEncoder(read_ranks(definition), pattern)


def merge_bytes(raw: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Join the neighbours of lowest rank, the leftmost first, until none are left to join."""
    parts = [raw[i:i + 1] for i in range(len(raw))]
    while True:
        joined = [(ranks[pair], i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in ranks]
        if not joined:
            return parts
        _, i = min(joined)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


def _parts(text: str) -> Iterator[str]:
    """Cut a very long text before spaces that follow a word, where a stretch always starts."""
    start = 0
    while len(text) - start > PART_CHARS and (cut := _CUT.search(text, start + PART_CHARS)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _shared_file(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file (about 1 MB), read on the driver and shipped to tasks."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _decode(tokens: dict[int, bytes], ids: bytes) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A few rows at a time, so that a worker holds the results of few texts."""
    for rows in batches:
        for start in range(0, len(rows), SLICE_ROWS):
            yield rows.iloc[start:start + SLICE_ROWS]


def with_token_ids(docs: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = PATTERN,
                   decode: bool = False) -> DataFrame:
    """Add ``token_ids``: the ids of each whole text as little-endian unsigned 32-bit integers.

    No special tokens are added or recognised.  Null and empty texts give empty
    ids.  With ``decode``, ``decoded`` holds the bytes that the ids stand for, from
    the same pass.  Columns of these names are replaced; repeated rows stay.
    """
    definition = _shared_file(docs.sparkSession, ranks_path)

    @F.pandas_udf("token_ids binary, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition.value, pattern)
        for texts in _slices(batches):
            ids = [encoder.encode(text) for text in texts]
            yield pd.DataFrame({"token_ids": ids, "decoded": [_decode(encoder.tokens, i) if decode else None for i in ids]})

    found = docs.withColumn("token_ids", encode(F.coalesce(F.col(text_col), F.lit(""))))
    if decode:
        found = found.withColumn("decoded", F.col("token_ids.decoded"))
    return found.withColumn("token_ids", F.col("token_ids.token_ids"))


def with_decoded_bytes(encoded: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that packed token ids stand for; null ids give none.

    A column named ``decoded`` is replaced.  An id outside the vocabulary is an error.
    """
    definition = _shared_file(encoded.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in read_ranks(definition.value).items()}
        for packed in _slices(batches):
            yield packed.map(lambda ids: _decode(tokens, ids))

    return encoded.withColumn("decoded", decode(F.coalesce(F.col(ids_col), F.lit(b""))))


def token_id_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both.

    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_token_ids(docs, path, decode=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
