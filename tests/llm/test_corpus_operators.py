"""Lines, passages and mixtures on small invented corpora with odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillroll.llm.mixing import mix_documents
from tillroll.llm.passages import equal_runs, repeated_passages

DOC_SCHEMA = "doc_id long, text string, lang string, source string, line string, id string"
LONG = " ".join(f"word{i}" for i in range(60))


def corpus(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 4}", "x", "y") for i, t in enumerate(texts)],
                                 DOC_SCHEMA)


def test_similar_passages_form_one_cluster(spark):
    docs = corpus(spark, [f"intro\n{LONG}", LONG.replace("word30", "changed"), None, "", LONG,
                          " ".join(f"other{i}" for i in range(60))])
    rows = {(r.id, r.line): (r.kept_id, r.removed) for r in repeated_passages(docs.drop("id")).collect()}
    assert rows == {(0, 1): (0, False), (1, 0): (0, True), (4, 0): (0, True)}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_inside_and_across_lines_are_found(spark):
    def own(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    shared, broken = own("shared", 51).split(), own("broken", 54).split()
    changed = [*shared[:25], "changed", *shared[26:]]
    docs = corpus(spark, [f"{own('a', 90)} {' '.join(shared)} {own('b', 40)}", f"{own('c', 7)}\n{own('d', 80)} {' '.join(shared).upper()}",
                          f"{own('e', 60)} {' '.join(broken[:15])}\n{' '.join(broken[15:])} {own('f', 60)}",
                          f"{own('g', 70)} {' '.join(broken[:40])}\n\n{' '.join(broken[40:])} {own('h', 70)}",
                          f"{own('i', 99)} {' '.join(shared[:49])} {own('j', 99)}"])
    rows = {(r.id, r.line, r.word, r.n_words, r.kept_id, r.removed) for r in repeated_passages(docs.drop("id")).collect()}
    assert rows == {(0, 0, 90, 51, 0, False), (1, 1, 87, 51, 0, True), (2, 0, 60, 54, 2, False), (3, 0, 70, 54, 2, True)}
    assert equal_runs(np.array(shared), np.array(changed)) == [(0, 51)]


def test_mixture_reaches_its_targets(spark):
    docs = corpus(spark, [f"{LONG} {'© Copyright' if i % 5 == 0 else ''}" for i in range(400)] + [None, ""])
    targets = {"source": spark.createDataFrame([("s0", 0.4), ("s1", 0.3), ("s2", 0.2), ("s3", 0.1)], "source string, target double"),
               "lang": spark.createDataFrame([("en", 0.5), ("", 0.5)], "lang string, target double")}
    mixed = mix_documents(docs, budget=0.5, targets=targets).persist()
    tokens = mixed.agg(F.sum("n_tokens")).first()[0]
    mass = F.sum(F.col("n_tokens") * F.col("expected_copies")) / (0.5 * tokens)
    assert {r[0]: r[1] for r in mixed.groupBy("source").agg(mass).collect()} == pytest.approx(
        {"s0": 0.4, "s1": 0.3, "s2": 0.2, "s3": 0.1}, abs=1e-3)
    assert {r[0]: r[1] for r in mixed.groupBy("lang").agg(mass).collect()} == pytest.approx({"en": 0.5, None: 0.5}, abs=1e-3)
    assert mixed.where("n_tokens = 0 and copies > 0").count() == 0 and mixed.count() == 402
    assert mix_documents(docs.limit(0)).count() == 0
