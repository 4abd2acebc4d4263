"""Quality rules for documents, with host-level strictness.

Each text is measured once (words, symbols, repeated lines, repeated word
runs).  *Base* rules reject a document by itself.  *Soft* rules point to
trouble but are often wrong about a single page, so the host decides: soft
failures are counted per host, the rate is shrunk towards the usual rate of
all hosts by a beta prior fitted to them, and the higher it is, the less a
document may exceed the soft limits.  On bad hosts any soft failure rejects, and
severe failures reject on every host.  Clean documents stay
wherever they come from, and a host with few documents can't be condemned by
one or two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.wordhash import sequence_hashes, span_hashes, word_spans
from tillroll.session import run_folder

MIN_WORDS = 50
RUN = 3
#: Failures of more than so many times a soft limit reject a document on any host.
SEVERE = 10
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def measure_text(text: bytes | None) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, lines with a word, repeated lines, words in repeated runs."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    raw = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_spans(raw)
    if not len(starts):
        return 0, 0, int(np.count_nonzero(_SYMBOL[raw])), 0, 0, 0
    spaces = len(raw) - int((ends - starts).sum())
    chars = len(raw) - int(np.count_nonzero((raw & 0xC0) == 0x80)) - spaces
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return (len(starts), chars, int(np.count_nonzero(_SYMBOL[raw])), len(lines),
            len(lines) - len(set(lines)), _repeated(span_hashes(raw, starts, ends)))


def _repeated(words: np.ndarray) -> int:
    """Words inside runs of three that occur twice or more."""
    if len(words) <= RUN:
        return 0
    runs = sequence_hashes(words, RUN)
    order = np.argsort(runs)
    same = np.diff(runs[order]) == 0
    if not same.any():
        return 0
    again = np.zeros(len(runs), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for k in range(RUN):
        covered[k:len(runs) + k] |= again
    return int(np.count_nonzero(covered))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a struct ``measures`` with the figures of ``MEASURES``; null texts have zeros."""

    @F.pandas_udf(MEASURES)
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measure_text(t) for t in texts], columns=names, dtype="int64")

    return docs.withColumn("measures", measures(F.col(text_col).cast("binary")))


def base_failure() -> Column:
    """Too short, or more than half of the words in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def soft_failure() -> Column:
    """Symbols on a tenth of the words, three in ten lines repeated, or odd word lengths."""
    mean_length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return ((10 * F.col("n_symbols") > F.col("n_words")) | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
            | (mean_length < 3) | (mean_length > 12))


def severity() -> Column:
    """How many times over a soft limit a document is, by the rule it breaks most."""
    words, lines = (F.greatest(n, F.lit(1)) for n in ("n_words", "n_lines"))
    mean_length = F.greatest("word_chars", F.lit(1)) / words
    return F.greatest(10 * F.col("n_symbols") / words, 10 * F.col("n_dup_lines") / (3 * lines), 3 / mean_length, mean_length / 12)


def host_rates(measured: DataFrame, host_col: str) -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk by a beta prior.

    The prior's mean and strength come from the mean and variance of all
    hosts' rates (method of moments, less the variance that counting itself
    brings).  Hosts that are all alike give a strong prior, few or a single
    host one of at least one document.
    """
    hosts = measured.groupBy(host_col).agg(
        F.count("*").alias("host_docs"),
        F.sum((F.col("base_failed") | F.col("soft_failed")).cast("long")).alias("host_failures"))
    rate = F.col("host_failures") / F.col("host_docs")
    mean, spread, per_doc = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_docs"))).first()
    mean = mean or 0.0
    noise = mean * (1 - mean)
    extra = max(1e-6, (spread or 0.0) - noise * (per_doc or 0.0))
    strength = min(1000.0, max(1.0, noise / extra - 1))
    return hosts.withColumn("host_rate", (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        host_col: str = "source", max_host_rate: float = 0.5) -> DataFrame:
    """Per document: its measures, ``base_failed``, ``soft_failed``, ``host_rate`` and ``kept``.

    Texts are measured once and the figures stored in the shared folder; only
    those small rows are grouped by host and joined back.  Documents without a
    host form one host together.  Null and empty texts fail the base rules.
    Repeated rows are judged each for itself.

    On hosts with a rate of half of ``max_host_rate`` or more, any soft failure
    rejects.  Below, a document may exceed the soft limits by a factor that grows
    with the inverse square of the rate, up to ``SEVERE``.
    """
    spark = docs.sparkSession
    out = f"{run_folder(spark, 'quality')}/measures"
    (with_measures(docs.select(F.col(id_col), F.col(host_col).alias("host"), F.col(text_col).alias("_text")), "_text")
     .select(id_col, F.coalesce("host", F.lit("")).alias("host"), "measures.*")
     .withColumn("base_failed", base_failure()).withColumn("soft_failed", soft_failure())
     .write.parquet(out))
    measured = spark.read.parquet(out)
    allowed = F.least(F.lit(SEVERE), F.pow(max_host_rate / 2 / F.greatest("host_rate", F.lit(1e-9)), F.lit(2)))
    strict = (allowed <= 1) | (severity() > allowed)
    return (measured.join(host_rates(measured, "host"), "host")
            .withColumn("kept", ~F.col("base_failed") & ~(strict & F.col("soft_failed"))))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document of a folder, its source being the host."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "soft_failed", "host_rate")
