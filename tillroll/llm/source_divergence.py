"""How far the vocabularies of a corpus' sources are apart, within each language.

Texts are split into words and counted with Arrow's compute functions inside
the tasks that read them: only partial counts are shuffled.  The merged counts
are stored with one row for each word of a language, holding its count in every
source, so that any part of that table can be compared by itself.  Each task
turns its rows into a matrix of words by sources, and the sums over all parts
are the divergences.

Everything is counted in whole numbers.  A word with count ``c`` has the share
``p = 1 + floor(10^9 (c + 2) / (N + 2 V))`` in a source with ``N`` kept words,
of ``V`` different ones in the language.  Two shares diverge by
``floor((p - q)^2 / (p + q))``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import stored
from tillroll.session import run_folder

#: Words are runs of letters; every character beyond ASCII counts as one.
_NO_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

#: Partial counts are merged inside a task up to this many rows, then sent on.
HELD_ROWS = 2_000_000
#: Cells of the matrices that a task works on at once.
CELLS = 2_000_000

_COUNTS = "lang string, source string, term string, count long, docs long"
_PARTS = "lang string, source string, part string, item string, value long"


class Group(NamedTuple):
    """The sources of one language, the kept words in each, and the language's number of different ones."""

    sources: list[str]
    words: list[int]
    terms: int


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every word by language and source, and an empty word for each source."""
    held: list[pa.Table] = []
    for batch in batches:
        held += _batch_counts(batch)
        if sum(map(len, held)) > HELD_ROWS:
            yield from _merged(held)
            held = []
    if held:
        yield from _merged(held)


def _batch_counts(batch: pa.RecordBatch) -> list[pa.Table]:
    lang, source = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
    words = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), _NO_LETTERS)
    terms = pc.list_flatten(words).dictionary_encode()
    in_docs = pa.table({"doc": pc.list_parent_indices(words), "term": terms.indices})
    in_docs = in_docs.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    counts = pa.table({"lang": lang.indices.take(in_docs["doc"]), "source": source.indices.take(in_docs["doc"]),
                       "term": in_docs["term"], "count": in_docs["count_all"]})
    counts = counts.group_by(["lang", "source", "term"], use_threads=False).aggregate(
        [("count", "sum"), ("count", "count")])
    spelled = pa.table({"lang": lang.dictionary.take(counts["lang"]), "source": source.dictionary.take(counts["source"]),
                        "term": terms.dictionary.take(counts["term"]), "count": counts["count_sum"],
                        "docs": counts["count_count"]})
    nothing = pa.array(np.zeros(len(batch), dtype=np.int64))
    seen = pa.table({"lang": batch.column("lang"), "source": batch.column("source"),
                     "term": pa.array([""] * len(batch), pa.string()), "count": nothing, "docs": nothing})
    return [spelled.filter(pc.not_equal(spelled["term"], "")), seen]


def _merged(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    merged = pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False).aggregate(
        [("count", "sum"), ("docs", "sum")])
    yield from merged.rename_columns(["lang", "source", "term", "count", "docs"]).to_batches(max_chunksize=100_000)


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, term, counts)`` for words in at least ``min_docs`` documents of a language.

    ``counts`` lists the sources that have the word.  The empty word of each
    language lists all of its sources, with counts of 0.
    """
    texts = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                          for name in ("lang", "source", "text")))
    by_source = (texts.mapInArrow(count_terms, _COUNTS).groupBy("lang", "term", "source")
                 .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("counts"))
            .where((F.col("term") == "") | (F.col("docs") >= min_docs)).select("lang", "term", "counts"))


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 counts / total)``, three digits at a time so that no step leaves 64 bits."""
    share, rest = np.zeros_like(counts), counts
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(groups: dict[str, Group], top: int):
    """A function over stored words that sums divergences between sources and finds their strongest words."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[str, np.ndarray] = {}
        strongest: dict[str, pd.DataFrame] = {}
        for batch in batches:
            for lang in batch.column("lang").unique():
                group, rows = groups[lang.as_py()], batch.filter(pc.equal(batch.column("lang"), lang))
                sums = pairs.setdefault(lang.as_py(), np.zeros((len(group.sources),) * 2, dtype=np.int64))
                rows = rows.filter(pc.not_equal(rows.column("term"), ""))
                step = max(1, CELLS // len(group.sources))
                for low in range(0, len(rows), step):
                    found = _compare_words(rows.slice(low, step), group, sums)
                    found = pd.concat([strongest[lang.as_py()], found]) if lang.as_py() in strongest else found
                    strongest[lang.as_py()] = (found.sort_values(["source", "value", "item"], ascending=[True, False, True])
                                               .groupby("source").head(top))
        for lang, sums in pairs.items():
            names = np.array(groups[lang].sources, dtype=object)
            left, right = np.nonzero(~np.eye(len(names), dtype=bool))
            yield _rows(lang, names[left], "pair", names[right], sums[left, right])
            if lang in strongest:
                found = strongest[lang]
                yield _rows(lang, names[found["source"]], "term", found["item"], found["value"])

    return compare


def _compare_words(rows: pa.RecordBatch, group: Group, sums: np.ndarray) -> pd.DataFrame:
    """Add the divergences of some words to ``sums``; return those that a source uses more than its language."""
    cells = pc.list_flatten(rows.column("counts"))
    source = pc.index_in(cells.field("source"), pa.array(group.sources, pa.string())).to_numpy()
    counts = np.zeros((len(rows), len(group.sources)), dtype=np.int64)
    counts[pc.list_parent_indices(rows.column("counts")).to_numpy(), source] = cells.field("count").to_numpy()
    words = np.array(group.words, dtype=np.int64)
    shares = _shares(counts + 2, words + 2 * group.terms)
    overall = _shares(counts.sum(axis=1, keepdims=True) + 2, words.sum(keepdims=True) + 2 * group.terms)
    for k in range(len(words) - 1):
        between = _divergence(shares[:, k:k + 1], shares[:, k + 1:]).sum(axis=0)
        sums[k, k + 1:] += between
        sums[k + 1:, k] += between
    term, source = np.nonzero((counts > 0) & (shares > overall))
    return pd.DataFrame({"source": source, "value": _divergence(shares, overall)[term, source],
                         "item": rows.column("term").to_numpy(zero_copy_only=False)[term]})


def _rows(lang: str, source, part: str, item, value) -> pa.RecordBatch:
    size = len(value)
    return pa.record_batch({"lang": pa.array([lang] * size, pa.string()), "source": pa.array(source, pa.string()),
                            "part": pa.array([part] * size, pa.string()), "item": pa.array(item, pa.string()),
                            "value": pa.array(value, pa.int64())})


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language of ``docs`` (``text``, ``lang``, ``source``) by their words.

    Part ``pair`` ranks the other sources of a source's language by their
    divergence from it.  Part ``term`` ranks the ``top`` words that a source uses
    more than its language does.  Equal values rank by ``item``.

    Nulls count as empty strings, which are a language and a source of their
    own; sources without any kept word still take part.  Repeated rows are
    documents of their own, other columns are ignored, and no documents give no
    rows.  Tasks get the list of sources, which is far smaller than the result:
    that has a row for each pair of them.
    """
    spark = docs.sparkSession
    terms = stored(kept_terms(docs, min_docs), run_folder(spark, "divergence"))
    sizes = (terms.select("lang", "term", F.explode("counts").alias("of")).groupBy("lang", F.col("of.source"))
             .agg(F.sum("of.count").alias("words")).orderBy("lang", "source"))
    vocabulary = {r["lang"]: r["count"] - 1 for r in terms.groupBy("lang").count().collect()}
    groups = {lang: Group([], [], size) for lang, size in vocabulary.items()}
    for row in sizes.collect():
        groups[row["lang"]].sources.append(row["source"])
        groups[row["lang"]].words.append(row["words"])
    parts = terms.mapInArrow(_compare(groups, top), _PARTS)
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top)))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of a folder's documents; see ``source_divergence``."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
