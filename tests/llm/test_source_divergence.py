"""Divergences of sources against a plain count with exact integers."""

import os
import re
from collections import Counter, defaultdict

from tillroll.llm.source_divergence import document_source_divergence, source_divergence


def plain_divergence(docs, min_docs, top):
    words, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
        words[lang or "", source or ""].update(found)
        seen[lang or ""].update(set(found))
    rows = set()
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        groups = {s: c for (of, s), c in words.items() if of == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        overall = shares(sum(groups.values(), Counter()))
        own = {s: shares(c) for s, c in groups.items()}
        for s, p in own.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), o) for o, q in own.items() if o != s]
            terms = [(-apart(p[t], overall[t]), t) for t in kept if groups[s][t] and p[t] > overall[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return rows


def test_small_corpus_with_odd_rows(spark):
    texts = ["The CAT sat; the cat_sat", "a cat, a hat", "Ünder the Über hat\x00the", None, "", "1 2 3 !", "the " * 5000,
             "東京 cat 東京", "sat sat sat"]
    rows = [(t, lang, source, "other") for i, t in enumerate(texts * 4)
            for lang, source in [(["en", "de", None][i % 3], ["a", "b", None, "é", "z"][i % 5])]]
    rows += [("nothing kept here", "xx", "a", "other"), (None, "xx", "b", "other"), ("lonely", "yy", "a", "other")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term string")
    result = source_divergence(docs, min_docs=3, top=2)
    assert result.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in result.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_divergence([r[:3] for r in rows], 3, 2)
    assert ("xx", "a", "pair", "b", 0, 1) in found
    assert source_divergence(docs.limit(0)).collect() == []


def test_whole_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()
    assert {tuple(r) for r in document_source_divergence(spark, folder).collect()} == plain_divergence(docs, 10, 10)
