"""Language of texts and of the words inside them, by a linear-chain conditional random field.

A sentence is a chain of words whose labels are languages.  A word speaks for
a language through the word itself (lexicon), its first and last bytes
(affixes) and its byte trigrams; learned transition weights say how readily
the language changes from word to word.  Forward-backward gives every word's
label probabilities, so text that switches languages is labelled word by
word, and a text's language is the one with the largest share of its words.

Training takes a bounded sample of labelled lines.  Their words are cut into
short stretches that are chained across languages, so that the model sees
switches although every document carries one label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.sentences import Words, affix_features, groups, read_words
from tillroll.session import bound_batches

AFFIX_BITS = 17
TRIGRAM_BITS = 16
LINES_PER_LANGUAGE = 3_000
LINE_CHARS = 600
UNDETERMINED = "und"


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams centred on each byte of each word, and where each word's begin."""
    raw = np.zeros(len(words.raw) + 2, dtype=np.uint32)
    raw[1:-1] = words.raw
    keys = ((raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS)
    sizes = words.ends - words.starts
    first = np.cumsum(sizes) - sizes
    inside = np.arange(int(sizes.sum())) + np.repeat(words.starts - first, sizes)
    return keys[inside], first


class ChainModel:
    """Weights of the random field; small enough to ship to every task."""

    def __init__(self, labels: list[str]) -> None:
        k = len(labels)
        self.labels = labels
        self.affix = np.zeros((1 << AFFIX_BITS, k), dtype=np.float32)
        self.trigram = np.zeros((1 << TRIGRAM_BITS, k), dtype=np.float32)
        self.change = np.zeros((k, k), dtype=np.float32)

    def marginals(self, words: Words) -> np.ndarray:
        """Probability of each label for each word."""
        scores = self._scores(affix_features(words, (3,), (2, 3), AFFIX_BITS), *_trigrams(words))
        return forward_backward(scores, words.sentence, self.change)[0]

    def _scores(self, affixes: np.ndarray, trigrams: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not len(first):
            return np.zeros((0, len(self.labels)), dtype=np.float32)
        scores = np.add.reduceat(self.trigram[trigrams], first, axis=0)
        for column in affixes.T:
            scores += self.affix[column]
        return scores

    def train(self, texts: list[str], labels: list[str], epochs: int = 12, rate: float = 0.3,
              stretch: int = 8, seed: int = 11) -> None:
        """Fit the weights to lines with one label each by AdaGrad on the chains' likelihood."""
        words = read_words(texts)
        gold = np.array([self.labels.index(x) for x in labels])[words.text]
        affixes, (trigrams, first) = affix_features(words, (3,), (2, 3), AFFIX_BITS), _trigrams(words)
        sizes = words.ends - words.starts
        rng = np.random.default_rng(seed)
        past = [np.full_like(w, 1e-3) for w in (self.affix, self.trigram, self.change)]
        cuts = np.flatnonzero(np.diff(words.text, prepend=-1, append=-1) | (rng.random(len(gold) + 1) < 1 / stretch))
        for _ in range(epochs):
            # Stretches of a few words in random order, three or so to a chain.
            deal = rng.permutation(len(cuts) - 1)
            order = np.concatenate([np.arange(cuts[i], cuts[i + 1]) for i in deal])
            chain = np.repeat(np.arange(len(deal)) // 3, np.diff(cuts)[deal])
            scores = self._scores(affixes, trigrams, first)[order]
            found, moves = forward_backward(scores, chain, self.change)
            wrong = -found
            wrong[np.arange(len(order)), gold[order]] += 1
            error = np.empty_like(wrong)
            error[order] = wrong
            inner = np.flatnonzero(np.diff(chain) == 0)
            seen = np.zeros_like(self.change)
            np.add.at(seen, (gold[order][inner], gold[order][inner + 1]), 1)
            steps = (
                np.stack([sum(np.bincount(c, e, len(self.affix)) for c in affixes.T) for e in error.T], axis=1),
                np.stack([np.bincount(trigrams, np.repeat(e, sizes), len(self.trigram)) for e in error.T], axis=1),
                seen - moves)
            for weights, squares, step in zip((self.affix, self.trigram, self.change), past, steps, strict=True):
                step = step - 0.01 * weights
                squares += step * step
                weights += rate * step / np.sqrt(squares)


def forward_backward(scores: np.ndarray, chain: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and expected label pairs of neighbours.

    ``chain`` numbers the chains without gaps in order of ``scores``.  All
    chains advance together, the longest first, one word a step.
    """
    if not len(scores):
        return scores, np.zeros_like(change)
    begin = np.flatnonzero(np.diff(chain, prepend=-1))
    size = np.diff(begin, append=len(chain))
    begin, size = begin[order := np.argsort(-size, kind="stable")], size[order]
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(change - change.max())
    ahead, back = np.empty_like(local), np.empty_like(local)
    active = np.searchsorted(-size, -np.arange(size[0]), side="left")  # chains longer than t
    state = local[begin]
    for t, n in enumerate(active):
        at = begin[:n] + t
        if t:
            state = (state[:n] @ step) * local[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    pairs = np.zeros_like(step)
    state = np.ones((0, len(step)), dtype=local.dtype)
    for t in range(len(active) - 1, -1, -1):
        at = begin[:active[t]] + t
        if len(state):
            after = local[at[:len(state)] + 1] * state
            joint = ahead[at[:len(state)]][:, :, None] * step * after[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            state = after @ step.T
            state /= state.sum(axis=1, keepdims=True)
        state = np.concatenate([state, np.ones((len(at) - len(state), len(step)), dtype=local.dtype)])
        back[at] = state
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True), pairs


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", lines_per_language: int = LINES_PER_LANGUAGE) -> ChainModel:
    """Fit a model to a bounded sample of lines of labelled documents.

    At most ``lines_per_language`` lines of up to ``LINE_CHARS`` characters are
    taken for each language, drawn by hash.  Rows without text or label are
    ignored; without any labelled row the model knows no language.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return ChainModel([])
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items()
                            for x in (lang, min(1_000_000, 1 + 2_000_000 * lines_per_language // n))])
    drawn = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < shares[F.col(lang_col)]
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id", "pos"), "line")
    lines = (known.where(drawn)
             .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.posexplode(F.split(text_col, "\n")))
             .select("id", "lang", "pos", F.substring("col", 1, LINE_CHARS).alias("line"))
             .where(F.length("line") >= 20)
             .withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= lines_per_language)
             .orderBy("lang", "rank").select("line", "lang").toPandas())
    model = ChainModel(sorted(counts))
    if len(lines):
        model.train(lines["line"].tolist(), lines["lang"].tolist())
    return model


def identify_languages(docs: DataFrame, model: ChainModel, text_col: str = "text") -> DataFrame:
    """Add a struct ``language``: ``name``, ``score`` and the ``shares`` of all labels.

    ``score`` is the share of the text's words that speak for ``name``.  Texts
    that are null or have no letter are ``und`` with score 0, and so is every
    text if the model knows no language.  Equal shares go to the earlier name.
    """
    bound_batches(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("name string, score double, shares map<string,double>")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shipped.value
        for texts in batches:
            rows = [row for group in groups(texts) for row in _languages(model, group)]
            yield pd.DataFrame(rows, columns=["name", "score", "shares"])

    return docs.withColumn("language", language(F.col(text_col)))


def _languages(model: ChainModel, texts: list[str]) -> Iterator[tuple[str, float, dict[str, float]]]:
    words = read_words(texts)
    found = model.marginals(words) if model.labels else np.zeros((len(words.text), 0))
    totals = np.stack([np.bincount(words.text, column, len(texts)) for column in found.T], axis=1) \
        if model.labels else np.zeros((len(texts), 0))
    for text, total in zip(texts, totals, strict=True):
        mass = total.sum()
        if mass == 0 or not any(map(str.isalpha, text)):
            yield UNDETERMINED, 0.0, {}
            continue
        best = int(total.argmax())
        yield model.labels[best], float(min(1.0, total[best] / mass)), dict(zip(model.labels, total / mass, strict=True))


def label_words(model: ChainModel, text: str) -> list[tuple[str, str]]:
    """The words of one text, in lower case, each with its most probable language."""
    words = read_words([text])
    names = model.marginals(words).argmax(axis=1)
    raw = words.raw.tobytes()
    return [(raw[a:b].decode("utf-8", "replace"), model.labels[k])
            for a, b, k in zip(words.starts, words.ends, names, strict=True)]


def held_out(id_col: str = "doc_id"):
    """A third of all documents, never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of a folder, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("language.name").alias("lang_pred"),
        "language.score", "language.shares")
