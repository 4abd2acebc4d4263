"""Near-duplicate documents: an exact Jaccard join on word n-grams.

A document's set holds its distinct runs of ``WIDTH`` words.  Two documents
link if their sets' Jaccard similarity reaches ``SIMILARITY`` percent, and
linked documents form components.

The join follows prefix filtering.  All n-grams have one order, rare ones
first; similar sets must share an n-gram among the first quarter or so of each
(the *prefix*), so only prefixes are joined.  Of the pairs found, those whose
sizes, positions or spread over hash ranges (*suffix filter*) rule out the
similarity are dropped, and the rest is verified on the texts, once per pair.

Documents that share a prefix n-gram are first compared with one of them and
with their neighbour in order of size only.  That joins groups of copies in a
number of pairs linear in their size.  A second pass compares, for every
n-gram, the documents that are still in different components, so no link
between components is missed, and no group is expanded into all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillroll.llm.components import connected_components, sized, stored
from tillroll.llm.wordhash import shingle_set
from tillroll.session import run_folder

WIDTH = 5
SIMILARITY = 75
#: Hash ranges of the suffix filter's histogram.
RANGES = 256
#: N-grams are counted in 2**COUNTER_BITS counters; a shared counter only makes the order less sharp.
COUNTER_BITS = 21
_CHUNK = 1 << 16


def _profiles(docs: DataFrame) -> DataFrame:
    """One row per document with its set's size, digest and histogram, and the counters' rows."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                grams = shingle_set(text, WIDTH)
                np.add.at(counts, grams >> np.uint64(64 - COUNTER_BITS), np.uint32(1))
                spread = np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=RANGES)
                rows.append((doc, len(grams), hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), spread,
                             None, None))
            yield pd.DataFrame(rows, columns=["id", "size", "digest", "spread", "chunk", "counts"])
        parts = []
        for chunk in range(len(counts) // _CHUNK):
            part = counts[chunk * _CHUNK:(chunk + 1) * _CHUNK]
            used = np.flatnonzero(part)
            if len(used):
                parts.append((None, None, None, None, chunk,
                              used.astype(np.uint16).tobytes() + part[used].tobytes()))
        yield pd.DataFrame(parts, columns=["id", "size", "digest", "spread", "chunk", "counts"])

    return docs.mapInPandas(profile, "id long, size int, digest binary, spread array<int>, chunk int, counts binary")


def _frequencies(profiles: DataFrame) -> np.ndarray:
    """The counters summed over all tasks: a table of fixed size."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, packed in zip(batch["chunk"], batch["counts"], strict=True):
                total = sums.setdefault(int(chunk), np.zeros(_CHUNK, dtype=np.uint64))
                n = len(packed) // 6
                total[np.frombuffer(packed, dtype=np.uint16, count=n)] += np.frombuffer(packed[2 * n:], dtype=np.uint32)
        yield pd.DataFrame([(c, t.tobytes()) for c, t in sums.items()], columns=["chunk", "counts"])

    chunks = (1 << COUNTER_BITS) // _CHUNK
    rows = (profiles.where("chunk is not null").select("chunk", "counts").repartition(chunks, "chunk")
            .mapInPandas(add, "chunk int, counts binary").collect())
    table = np.zeros((chunks, _CHUNK), dtype=np.uint64)
    for chunk, counts in rows:
        table[chunk] = np.frombuffer(counts, dtype=np.uint64)
    # Eight steps to each doubling are order enough.
    return np.round(8 * np.log2(table.ravel() + 1)).astype(np.uint16)


def _prefixes(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """The rarest n-grams of each document, as many as its prefix takes."""
    shipped = docs.sparkSession.sparkContext.broadcast(frequencies)

    def prefix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rarity = shipped.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                parts = []
                for doc, text in zip(batch["id"][at:at + 500], batch["text"][at:at + 500], strict=True):
                    grams = shingle_set(text, WIDTH)
                    n = len(grams)
                    if n:
                        order = np.argsort(rarity[grams >> np.uint64(64 - COUNTER_BITS)], kind="stable")
                        first = grams[order[:n - (SIMILARITY * n + 99) // 100 + 1]]
                        parts.append((first.view(np.int64), np.full(len(first), doc), np.full(len(first), n),
                                      np.arange(len(first))))
                if parts:
                    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
                    yield pd.DataFrame(dict(zip(("gram", "id", "size", "pos"), columns, strict=True)))

    return docs.mapInPandas(prefix, "gram long, id long, size int, pos int")


def _possible(a: str, b: str) -> Column:
    """Length and positional filters for documents that share an n-gram.

    If it is the first one they share, all n-grams before it are in one set
    only.  Similar documents pass at their first one, which is enough.
    """
    size_a, size_b, pos_a, pos_b = (F.col(f"{x}.{f}") for f in ("size", "pos") for x in (a, b))
    return ((100 * F.least(size_a, size_b) >= SIMILARITY * F.greatest(size_a, size_b))
            & ((100 + SIMILARITY) * (pos_a + pos_b) <= (100 - SIMILARITY) * (size_a + size_b))
            & ((100 + SIMILARITY) * F.least(size_a - pos_a, size_b - pos_b) >= SIMILARITY * (size_a + size_b)))


def _pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.where(_possible(a, b)).select(
        F.least(f"{a}.id", f"{b}.id").alias("a"), F.greatest(f"{a}.id", f"{b}.id").alias("b")).distinct()


@F.pandas_udf(BooleanType())
def similar_texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Whether the n-gram sets of two texts reach the similarity."""
    for left, right in batches:
        last, grams, out = None, None, []
        for x, y in zip(left, right, strict=True):
            if x is not last:
                last, grams = x, shingle_set(x, WIDTH)
            other = shingle_set(y, WIDTH)
            shared = len(np.intersect1d(grams, other, assume_unique=True))
            out.append(100 * shared >= SIMILARITY * (len(grams) + len(other) - shared))
        yield pd.Series(out, dtype="bool")


def _links(pairs: DataFrame, profiles: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The pairs that are similar: suffix filter on the histograms, then the texts."""
    spread = profiles.select("id", "size", "spread")
    apart = F.aggregate(F.zip_with("x.spread", "y.spread", lambda p, q: F.abs(p - q)), F.lit(0), lambda s, d: s + d)
    # |A or B| - |A and B| is at least the histograms' distance, and at most what the similarity allows.
    near = (pairs.join(spread.alias("x"), F.col("a") == F.col("x.id")).join(spread.alias("y"), F.col("b") == F.col("y.id"))
            .where((100 + SIMILARITY) * apart <= (100 - SIMILARITY) * (F.col("x.size") + F.col("y.size"))).select("a", "b"))
    near = stored(near, f"{folder}/near")
    ids = sized(near.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = stored(docs.join(ids, "id", "left_semi"), f"{folder}/texts")
    both = (near.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return stored(both.where(similar_texts("text_a", "text_b")).select("a", "b"), f"{folder}/links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every document.

    ``component_id`` is the smallest id reachable by links, the document's own
    included.  Null and blank texts have no n-grams and link with nothing; a
    text of fewer words than an n-gram has is one n-gram as a whole.  Rows with
    a null id are ignored.  A repeated row comes out once for each copy.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ngram_join")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .where("id is not null")
    measured = stored(_profiles(docs), f"{folder}/profiles")
    profiles = measured.where("chunk is null")
    # Equal sets are one class, represented by its smallest id.
    classes = stored(profiles.where("size > 0").groupBy("digest", "size").agg(F.min("id").alias("class")),
                     f"{folder}/classes")
    of_class = stored(profiles.where("size > 0").join(classes, ["digest", "size"]).where("id > class")
                      .select("id", "class").distinct(), f"{folder}/copies")
    single = docs.join(sized(of_class.select("id")), "id", "left_anti")
    by_gram = Window.partitionBy("gram").orderBy("pos", "size", "id")
    me = F.struct("id", "size", "pos").alias("me")
    shared = stored(_prefixes(single, _frequencies(measured)).select("gram", "pos", "size", "id", me)
                    .select("gram", "me", F.first("me").over(by_gram).alias("first"), F.lag("me").over(by_gram).alias("last"),
                            F.row_number().over(by_gram).alias("rank"))
                    .where("rank > 1"), f"{folder}/shared")
    chained = _pairs(shared.select("me", F.explode(F.array("first", "last")).alias("other")), "me", "other")
    links = _links(chained, profiles, single, f"{folder}/one")
    found = connected_components(spark, links, "a", "b")
    more = _links(_across(shared, found).join(chained, ["a", "b"], "left_anti"), profiles, single, f"{folder}/two")
    if more.take(1):
        found = connected_components(spark, links.union(more), "a", "b")
    linked = found.select(F.col("id").alias("class"), "component")
    return (profiles.join(of_class, "id", "left").withColumn("class", F.coalesce("class", "id"))
            .join(linked, "class", "left")
            .select("id", F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("component", "class").alias("component_id")))


def _across(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs that share a prefix n-gram but are in different components."""
    crowded = shared.where("rank > 2").select("gram").distinct()
    members = (shared.join(crowded, "gram")
               .select("gram", F.explode(F.when(F.col("rank") == 2, F.array("first", "me"))
                                         .otherwise(F.array("me"))).alias("me")))
    placed = (members.join(found.select(F.col("id").alias("member"), "component"),
                           F.col("me.id") == F.col("member"), "left")
              .select("gram", "me", F.coalesce("component", "me.id").alias("component")))
    split = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("gram")
    open_rows = placed.join(split, "gram")
    other = open_rows.select("gram", F.col("me").alias("other"), F.col("component").alias("other_component"))
    return _pairs(open_rows.join(other, "gram").where("component < other_component"), "me", "other")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder with the size of its n-gram set and its component."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).withColumnRenamed("id", "doc_id")
