"""Language and toxicity models: exact inference, held-out accuracy, odd rows."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.language_id import (ChainModel, forward_backward, identify_languages, label_words,
                                      predict_languages, train_language_model)
from tillroll.llm.toxicity import score_toxicity, toxicity_scores, train_toxicity_model

DOC_SCHEMA = "doc_id long, text string, lang string, language string, toxicity int"


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(4)
    sizes, k = [3, 1, 4], 3
    scores, change = rng.normal(size=(sum(sizes), k)), rng.normal(size=(k, k))
    found, pairs = forward_backward(scores, np.repeat(np.arange(3), sizes), change)
    wanted, wanted_pairs, at = np.zeros_like(scores), np.zeros_like(change), 0
    for n in sizes:
        total, own, own_pairs = 0.0, np.zeros((n, k)), np.zeros((k, k))
        for path in itertools.product(range(k), repeat=n):
            p = np.exp(sum(scores[at + i, x] for i, x in enumerate(path))
                       + sum(change[a, b] for a, b in itertools.pairwise(path)))
            total += p
            for i, x in enumerate(path):
                own[i, x] += p
            for a, b in itertools.pairwise(path):
                own_pairs[a, b] += p
        wanted[at:at + n] = own / total
        wanted_pairs += own_pairs / total
        at += n
    assert np.allclose(found, wanted) and np.allclose(pairs, wanted_pairs)


def test_languages_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = predict_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_words_of_switching_text_and_odd_rows(spark):
    # Made up for the test: two tiny languages with words of their own.
    lines = ["the quick dog runs with that other thing over there", "der schnelle hund läuft mit einer katze über die straße"]
    docs = spark.createDataFrame([(i, lines[i % 2], "en" if i % 2 == 0 else "de", "x", 1) for i in range(60)], DOC_SCHEMA)
    model = train_language_model(docs)
    labels = dict(label_words(model, "the quick dog runs mit einer katze über die straße"))
    assert labels["quick"] == labels["dog"] == "en" and labels["katze"] == labels["straße"] == "de"
    odd = spark.createDataFrame([(1, None, "en", "x", 1), (2, "", None, "x", None), (3, "12 — 34!", None, None, 1),
                                 (4, lines[1] * 3000, None, None, 1), (4, lines[1] * 3000, None, None, 1)], DOC_SCHEMA)
    rows = identify_languages(odd.drop("language"), model).orderBy("doc_id").collect()
    assert [r.language.name for r in rows] == ["und", "und", "und", "de", "de"]
    assert all(0 <= r.language.score <= 1 for r in rows)
    empty = train_language_model(docs.limit(0))
    assert [r.language.name for r in identify_languages(odd, empty).collect()] == ["und"] * 5
    assert identify_languages(odd.limit(0), ChainModel([])).count() == 0


@pytest.mark.parametrize("scale, recall", [("sf0.01", 0.5), ("sf0.1", 0.85)])
def test_toxicity_of_held_out_documents(spark, data_dir, scale, recall):
    folder = f"{data_dir}/{scale}"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    counts = {(r.toxic, r.predicted): r["count"] for r in toxicity_scores(spark, folder).where("held_out")
              .join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts.get((1, 1), 0) >= recall * (counts.get((1, 1), 0) + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


def test_offending_sentence_is_located(spark):
    # Made up for the test: one insult tells toxic documents from harmless ones.
    rows = [(i, f"A calm start {i}. {('You utter', 'Such a', 'What a')[i % 3]} {'nitwit' if i % 4 == 0 else 'person'}! "
             "The end.", None, None, None) for i in range(240)]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = train_toxicity_model(docs, labels)
    odd = spark.createDataFrame([(1, "Fine weather. Such a nitwit. Bye", None, None, None), (2, None, None, None, None),
                                 (3, "", None, None, None), (4, "?!", None, None, None)], DOC_SCHEMA).drop("toxicity")
    found = {r.doc_id: r.toxicity for r in score_toxicity(odd, model).collect()}
    assert found[1].score > 0.5 and [(s.number, s.text) for s in found[1].sentences] == [(1, "such a nitwit")]
    assert all(found[i].score < 0.5 and found[i].sentences == [] for i in (2, 3, 4))
    blank = train_toxicity_model(docs, labels.limit(0))
    assert all(r.toxicity.score < 0.5 for r in score_toxicity(odd, blank).collect())


def test_length_alone_is_not_toxic(spark):
    """Texts are made up.  One insult in a very long text still tells; harmless sentences add nothing."""
    rows = [(i, f"A calm start {i}. Such a {'nitwit' if i % 4 == 0 else 'person'}! The end.") for i in range(240)]
    rows += [(1000 + i, "A calm start. " * 3000 + ("Such a nitwit!" if i % 2 else "")) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.col("text").contains("nitwit").cast("int").alias("toxic"))
    model = train_toxicity_model(docs, labels)
    unknown = " ".join(f"Word{i} follows{i * 7} other{i * 13} ones." for i in range(10_000))
    texts = [(1, unknown), (2, unknown + " Such a nitwit!"), (3, "Such a nitwit!"), (4, "Such a nitwit! Fine. What a nitwit.")]
    found = {r.doc_id: r.toxicity for r in score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert found[1].score < 0.01
    assert found[2].score == pytest.approx(found[3].score, abs=0.01) and found[3].score > 0.5
    harmless = [1 - s.score for s in found[4].sentences]
    assert len(harmless) == 2 and found[4].score == pytest.approx(1 - harmless[0] * harmless[1])
