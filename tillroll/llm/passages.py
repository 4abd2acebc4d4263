"""Repeated passages across documents: similar paragraphs, and runs of words inside any text.

A paragraph is a line of a text with at least ``MIN_WORDS`` words.  Its set
holds the distinct runs of five words.  ``BANDS`` short bands of MinHash values
are tuned for recall: two paragraphs whose sets reach a Jaccard similarity of
0.75 share a band with a probability over 0.998.  Paragraphs that share one
are compared exactly, and the similar ones form clusters of which one
occurrence is kept.  Equal paragraphs are joined beforehand and count as one.

A passage can also repeat inside longer lines that differ otherwise, or across
line breaks.  For those, each text has anchors: of every ``WINDOW`` successive
runs of ``SEED`` words, the one with the lowest hash.  The choice depends on the
words alone, so two texts that share ``SEED + WINDOW - 1`` words in a row share
an anchor.  Around it the texts are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.buckets import similar_groups, with_line_texts
from tillroll.llm.components import sized, stored
from tillroll.llm.ngram_join import SIMILARITY, similar_texts
from tillroll.llm.wordhash import LOWER, joined_texts, mix, sequence_hashes, span_hashes, word_spans
from tillroll.session import run_folder

WIDTH = 5
MIN_WORDS = 10
BANDS, ROWS = 12, 3
SEED, WINDOW = 12, 24
#: Words of a repeated run that needn't be a paragraph.
MIN_RUN = 50
#: So many words in a row may differ between two stretches of ``MIN_EQUAL`` equal ones.
MAX_CHANGED, MIN_EQUAL = 3, 20
_MULTIPLIERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def paragraph_keys(text: bytes | None) -> tuple[np.ndarray, ...]:
    """Of a text's paragraphs: line numbers, word counts, identities, band keys and marks.

    The marks are 256 bits, one set for each range of hashes that a run falls in.
    """
    none = np.zeros(0, dtype=np.int64)
    nothing = none, none, none, np.zeros((0, BANDS), dtype=np.int64), np.zeros((0, 4), dtype=np.int64)
    if not text:
        return nothing
    raw = np.frombuffer(text.translate(LOWER), dtype=np.uint8)
    starts, ends = word_spans(raw)
    line = np.searchsorted(np.flatnonzero(raw == 10), starts)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    sizes = np.diff(first, append=len(line))
    long = sizes >= MIN_WORDS
    first, sizes = first[long], sizes[long]
    if not len(first):
        return nothing
    words = span_hashes(raw, starts, ends)
    grams = sequence_hashes(words, WIDTH)
    # The runs of a paragraph: from its first word to WIDTH - 1 words before its end.
    runs = sizes - WIDTH + 1
    begin = np.cumsum(runs) - runs
    inside = grams[np.arange(int(runs.sum())) + np.repeat(first - begin, runs)]
    order = np.arange(len(inside), dtype=np.uint64) - np.repeat(begin, runs).astype(np.uint64)
    identity = mix(np.add.reduceat(mix(inside + order * np.uint64(0x9E3779B97F4A7C15)), begin))
    keys = np.empty((len(first), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(first), band, dtype=np.uint64)
        for row in range(ROWS):
            low = np.minimum.reduceat(inside * _MULTIPLIERS[band * ROWS + row], begin)
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + low)
        keys[:, band] = key
    bit = np.uint64(1) << (inside >> np.uint64(56) & np.uint64(63))
    marks = np.stack([np.bitwise_or.reduceat(np.where(inside >> np.uint64(62) == part, bit, np.uint64(0)), begin)
                      for part in range(4)], axis=1)
    return line[first], sizes, identity.view(np.int64), keys.view(np.int64), marks.view(np.int64)


def may_be_similar(x: str, y: str) -> Column:
    """Whether two paragraphs' marks leave room for a Jaccard similarity of 0.75.

    Each mark that only one has stands for a run that only one has.
    """
    apart = sum(F.bit_count(F.col(f"{x}.marks")[i].bitwiseXOR(F.col(f"{y}.marks")[i])) for i in range(4))
    return (100 + SIMILARITY) * apart <= (100 - SIMILARITY) * (F.col(f"{x}.n_words") + F.col(f"{y}.n_words"))


def _paragraphs(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place, text in joined_texts(batch["id"], batch["text"]):
                line, n_words, identity, keys, marks = paragraph_keys(text)
                doc, line = place(line)
                if len(line):
                    yield pd.DataFrame({"id": doc, "line": line, "n_words": n_words, "class": identity,
                                        "keys": list(keys), "marks": list(marks)})

    return docs.mapInPandas(read, "id long, line int, n_words int, class long, keys array<long>, marks array<long>")


def _repeated_paragraphs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every occurrence of a paragraph that has an equal or similar one elsewhere."""
    found = stored(_paragraphs(docs), f"{folder}/paragraphs")
    classes = stored(found.groupBy("class").agg(F.min(F.struct("id", "line")).alias("at"), F.first("keys").alias("keys"),
                                               F.first(F.struct("n_words", "marks")).alias("sketch")),
                     f"{folder}/classes")
    places = classes.select(F.col("class").alias("id"), "at")

    def verify(pairs: DataFrame) -> DataFrame:
        both = with_line_texts(pairs, places, docs)
        return both.where(similar_texts(F.col("x").cast("binary"), F.col("y").cast("binary"))).select("a", "b")

    groups = similar_groups(spark, classes.select(F.explode("keys").alias("key"), F.col("class").alias("id")),
                            classes.select(F.col("class").alias("id"), "sketch"), may_be_similar, verify, folder)
    placed = (found.select("id", "line", "n_words", "class").distinct()
              .join(groups.select(F.col("id").alias("class"), "component"), "class", "left")
              .withColumn("cluster", F.coalesce("component", "class")))
    clusters = (placed.groupBy("cluster").agg(F.count("*").alias("occurrences"), F.min(F.struct("id", "line")).alias("kept"))
                .where("occurrences > 1"))
    return placed.join(clusters, "cluster").select(
        "id", "line", "n_words", "cluster", "occurrences", F.col("kept.id").alias("kept_id"),
        F.col("kept.line").alias("kept_line"), (F.struct("id", "line") != F.col("kept")).alias("removed"))


def anchors(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and hashes of a text's anchors."""
    words, _ = _words(text)
    if len(words) < SEED:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    runs = sequence_hashes(words, SEED)
    windows = np.lib.stride_tricks.sliding_window_view(runs, min(WINDOW, len(runs)))
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    # Text that repeats itself at once has equal anchors close together; one in each window is enough.
    new = (np.diff(runs[at], prepend=~runs[at[:1]]) != 0) | (np.diff(at // WINDOW, prepend=-1) != 0)
    return at[new], runs[at[new]].view(np.int64)


def _words(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and line numbers of all words."""
    raw = np.frombuffer((text or b"").translate(LOWER), dtype=np.uint8)
    starts, ends = word_spans(raw)
    return span_hashes(raw, starts, ends), np.searchsorted(np.flatnonzero(raw == 10), starts)


def equal_runs(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the stretches of at least ``MIN_RUN`` words in which two aligned texts agree."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], x == y, [False]]).astype(np.int8)))
    runs: list[tuple[int, int]] = []
    last = 0  # equal words right before the end of the last run
    for start, end in edges.reshape(-1, 2).tolist():
        if runs and start - runs[-1][1] <= MAX_CHANGED and min(last, end - start) >= MIN_EQUAL:
            runs[-1] = runs[-1][0], end
        else:
            runs.append((start, end))
        last = end - start
    return [(start, end) for start, end in runs if end - start >= MIN_RUN]


def _repeated_runs(docs: DataFrame, folder: str) -> DataFrame:
    """``(id, line, word, n_words, kept_id, kept_line, kept_word)`` of runs that stand earlier, by id and word, too."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(text) for text in batch["text"]]
            yield pd.DataFrame({"seed": np.concatenate([seed for _, seed in found]),
                                "id": np.repeat(batch["id"].to_numpy(), [len(at) for at, _ in found]),
                                "word": np.concatenate([at for at, _ in found])})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, words, lines = None, None, None
        for batch in batches:
            parts = []
            for text, start, end in zip(batch["text"], batch["start"], batch["end"], strict=True):
                if text != last:
                    last, (words, lines) = text, _words(text)
                parts.append((words[start:end].astype(np.uint32).tobytes(), lines[start:end].astype(np.int32).tobytes()))
            yield batch[["a", "b", "shift", "later", "start"]].assign(words=[w for w, _ in parts], lines=[n for _, n in parts])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for a, b, x, y in zip(batch["a"], batch["b"], batch["x"], batch["y"], strict=True):
                p, q = (np.frombuffer(side["words"], dtype=np.uint32) for side in (x, y))
                size = min(len(p), len(q))
                for start, end in equal_runs(p[:size], q[:size]):
                    line, kept_line = (int(np.frombuffer(side["lines"], dtype=np.int32)[start]) for side in (y, x))
                    rows.append((b, line, y["start"] + start, end - start, a, kept_line, x["start"] + start))
            yield pd.DataFrame(rows, columns=["id", "line", "word", "n_words", "kept_id", "kept_line", "kept_word"])

    seeds = stored(docs.mapInPandas(find, "seed long, id long, word int"), f"{folder}/seeds")
    at = F.struct("id", "word")
    repeated = stored(seeds.groupBy("seed").agg(F.min(at).alias("first"), F.max(at).alias("last"))
                      .where("first < last").select("seed", "first"), f"{folder}/repeated")
    # Anchors at the same distance from their first occurrences belong to one comparison.
    pairs = (seeds.join(sized(repeated), "seed").where(at > F.col("first"))
             .groupBy(F.col("first.id").alias("a"), F.col("id").alias("b"), (F.col("word") - F.col("first.word")).alias("shift"))
             .agg(F.min("word").alias("low"), F.max("word").alias("high")))
    before = F.least(F.lit(MIN_RUN), "low", F.col("low") - F.col("shift"))
    start, end = F.col("low") - before, F.col("high") + SEED + MIN_RUN
    wanted = stored(pairs.select("a", "b", "shift", F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.lit(False).alias("later"), (start - F.col("shift")).alias("start"),
                 (end - F.col("shift")).alias("end")),
        F.struct(F.col("b").alias("id"), F.lit(True).alias("later"), start.alias("start"), end.alias("end")))).alias("side"))
        .select("a", "b", "shift", "side.*"), f"{folder}/wanted")
    sides = docs.join(sized(wanted), "id").select("a", "b", "shift", "later", "start", "end", "text").mapInPandas(
        cut, "a long, b long, shift int, later boolean, start int, words binary, lines binary")
    side = F.struct("start", "words", "lines")
    both = sides.groupBy("a", "b", "shift").agg(F.max(F.when(~F.col("later"), side)).alias("x"),
                                                F.max(F.when(F.col("later"), side)).alias("y"))
    return stored(both.select("a", "b", "x", "y").mapInPandas(
        compare, "id long, line int, word int, n_words int, kept_id long, kept_line int, kept_word int"), f"{folder}/runs")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every occurrence of a passage that has an equal or similar one elsewhere.

    Columns: ``id`` and ``line`` (from 0) where the occurrence begins, ``word``,
    ``n_words``, ``cluster``, ``occurrences`` of the cluster, ``kept_id`` and
    ``kept_line``, the first occurrence by id and position, and ``removed``, true
    for all others.  ``word`` is null for whole paragraphs.  For runs of
    ``MIN_RUN`` words or more, wherever they begin and end, it is the number of
    the first word in the document (from 0); such a run may hold paragraphs that
    are listed too.

    Repeats inside one document count.  Null and empty texts and rows without
    an id have no passages.  A repeated row counts as one document.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "passages")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .where("id is not null")
    columns = ["id", "line", "word", "n_words", "cluster", "occurrences", "kept_id", "kept_line", "removed"]
    paragraphs = _repeated_paragraphs(spark, docs, folder).withColumn("word", F.lit(None).cast("int"))
    runs = _repeated_runs(docs, folder).withColumn("cluster", F.xxhash64("kept_id", "kept_word", "n_words"))
    kept = runs.groupBy("cluster", "kept_id", "kept_line", "kept_word", "n_words").agg((F.count("*") + 1).alias("occurrences"))
    copies = (runs.join(kept.select("cluster", "occurrences"), "cluster").withColumn("removed", F.lit(True)))
    firsts = kept.select(F.col("kept_id").alias("id"), F.col("kept_line").alias("line"), F.col("kept_word").alias("word"),
                         "n_words", "cluster", "occurrences", "kept_id", "kept_line", F.lit(False).alias("removed"))
    return paragraphs.select(columns).union(copies.select(columns)).union(firsts.select(columns))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of a folder's documents, one row per occurrence."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return repeated_passages(docs).withColumnRenamed("id", "doc_id").withColumnRenamed("kept_id", "kept_doc_id")
