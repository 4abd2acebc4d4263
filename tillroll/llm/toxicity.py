"""Toxicity of texts and the sentences that cause it, learned from document labels alone.

Multiple-instance learning: a document is a bag of sentences.  A logistic
model scores each sentence from its words and their first bytes, and a
document is toxic unless all of its sentences are harmless (noisy-or).  A
sentence without any telling word is harmless for certain, so a text doesn't get
more toxic by its length alone.  Only documents are labelled; the likelihood of their labels passes the blame to the
sentences that explain it, so the same scores locate the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.sentences import Words, affix_features, groups, read_words

#: Features are told apart by this many bits of their hash, and counted in buckets by the last few.
BITS = 40
BUCKETS = 1 << 20
PREFIXES = (4, 5)
SAMPLE_DOCS = 8_000
SAMPLE_CHARS = 50_000_000
#: To get a weight, a feature has to occur in this many sampled documents,
#: and this many times as often in toxic documents as in all.
MIN_DOCS = 3
MIN_LIFT = 2.0
#: Pull of each weight to 0: evidence worth less than this many documents is dropped.
SPARSITY = 1.0


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class SentenceModel:
    """The hashes of telling features in order, their weights, and the bias of sentences that have any."""

    def __init__(self) -> None:
        self.features = np.zeros(0, dtype=np.int64)
        self.weights = np.zeros(0)
        self.bias = -9.0

    def sentence_scores(self, words: Words) -> np.ndarray:
        """Probability that each sentence with a word is toxic."""
        if not len(words.sentence):
            return np.zeros(0)
        if not len(self.features):
            return np.zeros(words.sentence[-1] + 1)
        features = affix_features(words, PREFIXES, (), BITS)
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        speak = np.where(self.features[at] == features, self.weights[at], 0.0).sum(axis=1)
        evidence = np.bincount(words.sentence, speak)
        return np.where(evidence > 0, _sigmoid(self.bias + evidence), 0.0)

    def train(self, texts: list[str], toxic: np.ndarray, epochs: int = 150, rate: float = 0.3) -> None:
        """Fit by AdaGrad on the likelihood of the documents' labels."""
        parts, sentence_doc = [], []
        seen, seen_toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
        done = sentences = 0
        for group in groups(texts):
            words = read_words(group)
            if len(words.text):
                features = affix_features(words, PREFIXES, (), BITS)
                owner = np.zeros(words.sentence[-1] + 1, dtype=np.int64)
                owner[words.sentence] = words.text + done
                cells = np.unique(words.sentence[:, None] << BITS | features)
                where, feature = cells >> BITS, cells & ((1 << BITS) - 1)
                in_docs = np.unique(owner[where] * BUCKETS + feature % BUCKETS)
                seen += np.bincount(in_docs % BUCKETS, minlength=BUCKETS)
                seen_toxic += np.bincount(in_docs % BUCKETS, toxic[in_docs // BUCKETS], BUCKETS)
                parts.append(((where + sentences).astype(np.int32), feature))
                sentence_doc.append(owner)
                sentences += len(owner)
            done += len(group)
        if not parts:
            return
        used = (seen >= MIN_DOCS) & (seen_toxic >= MIN_LIFT * toxic.mean() * seen)
        where = np.concatenate([w[used[f % BUCKETS]] for w, f in parts])
        feature = np.concatenate([f[used[f % BUCKETS]] for _, f in parts])
        told, where = np.unique(where, return_inverse=True)  # other sentences are harmless for certain
        docs = np.concatenate(sentence_doc)[told]
        names, feature = np.unique(feature, return_inverse=True)
        weights, squares = np.zeros(len(names)), np.full(len(names), 1e-2)
        bias, bias_squares = -6.0, 1e-2
        for _ in range(epochs):
            score = _sigmoid(bias + np.bincount(where, weights[feature], len(docs)))
            clean = np.exp(np.bincount(docs, np.log1p(-score), len(texts)))  # probability of no toxic sentence
            blame = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
            error = blame[docs] * score
            step = np.bincount(feature, error[where], len(names)) - 0.05 * weights
            squares += step * step
            weights = np.maximum(0, weights + rate * (step - SPARSITY) / np.sqrt(squares))
            bias_squares += error.sum() ** 2
            bias += rate * error.sum() / np.sqrt(bias_squares)
        self.features, self.weights = names[weights > 0], weights[weights > 0]
        self.bias = float(bias)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS,
                         sample_chars: int = SAMPLE_CHARS) -> SentenceModel:
    """Fit a model to a sample of about ``sample_docs`` labelled documents, drawn by hash of their id.

    If these hold more than ``sample_chars`` characters, fewer are drawn; each
    document has the same chance, however long it is.  Rows without a text or
    label are ignored; without any toxic or any harmless one every text scores 0.
    """
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label_col)
    share = 1_000_000 * sample_docs / max(sample_docs, known.count())
    drawn = docs.select(id_col, text_col).where((draw < share) & F.col(text_col).isNotNull()).join(
        F.broadcast(known.where(draw < share)), id_col)  # about sample_docs rows
    chars = drawn.agg(F.sum(F.length(text_col))).first()[0] or 0
    sample = drawn.where(draw < share * sample_chars / max(sample_chars, chars)).orderBy(id_col).toPandas()
    model = SentenceModel()
    toxic = sample[label_col].to_numpy()
    if len(set(toxic.tolist())) > 1:
        model.train(sample[text_col].tolist(), toxic)
    return model


def score_toxicity(docs: DataFrame, model: SentenceModel, text_col: str = "text",
                   sentence_threshold: float = 0.5) -> DataFrame:
    """Add a struct ``toxicity``: the text's ``score`` and its offending ``sentences``.

    ``sentences`` holds the number (from 0, among sentences with a word), text
    and score of each sentence at or above the threshold.  Null and empty
    texts score 0 and have none.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, sentences array<struct<number:int,text:string,score:double>>")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [row for group in groups(texts) for row in _judge(shipped.value, group, sentence_threshold)]
            yield pd.DataFrame(rows, columns=["score", "sentences"])

    return docs.withColumn("toxicity", toxicity(F.col(text_col)))


def _judge(model: SentenceModel, texts: list[str], threshold: float) -> Iterator[tuple[float, list[dict]]]:
    words = read_words(texts)
    scores = model.sentence_scores(words)
    first = np.flatnonzero(np.diff(words.sentence, prepend=-1))
    owner = words.text[first]
    clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(scores, 1 - 1e-12)), len(texts)))
    last = np.append(first[1:], len(words.text)) - 1
    begin = np.searchsorted(owner, np.arange(len(texts)))
    offending: dict[int, list[dict]] = {}
    for i in np.flatnonzero(scores >= threshold):
        text = words.raw[words.starts[first[i]]:words.ends[last[i]]].tobytes().decode("utf-8", "replace")
        offending.setdefault(int(owner[i]), []).append(
            {"number": int(i - begin[owner[i]]), "text": text, "score": float(scores[i])})
    for i in range(len(texts)):
        yield float(1 - clean[i]), offending.get(i, [])


def held_out(id_col: str = "doc_id"):
    """A fifth of all documents, never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a folder, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train_toxicity_model(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.sentences")
