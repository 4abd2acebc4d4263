"""Joins of near duplicates and components against comparing everything with everything."""

import random
import re

from tillroll.llm.components import connected_components
from tillroll.llm.ngram_join import near_duplicates

DOC_SCHEMA = "doc_id long, text string, size int, component string"


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_odd_links(spark):
    rnd = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 900)]
    links += [(rnd.randint(1000, 1400), rnd.randint(1000, 1400)) for _ in range(250)] + [(7, 7)]
    rows = spark.createDataFrame([*links, (None, 3), (4, None), *links[:5]], "a long, b long")
    found = {r.id: r.component for r in connected_components(spark, rows, "a", "b").collect()}
    nodes = {n for link in links for n in link}
    assert {n: found.get(n, n) for n in nodes} == components(nodes, links)
    assert connected_components(spark, rows.limit(0), "a", "b").count() == 0


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def copy_groups(seed, groups, copies):
    """Invented texts in groups whose members differ by a few words."""
    rnd = random.Random(seed)
    texts = []
    for _ in range(groups):
        base = [f"w{rnd.randint(0, 300)}" for _ in range(rnd.choice([3, 5, 12, 60, 120]))]
        for _ in range(rnd.randint(1, copies)):
            words = list(base)
            for _ in range(rnd.randint(0, max(1, len(base) // 25))):
                words[rnd.randrange(len(words))] = f"x{rnd.randint(0, 9999)}"
            texts.append(" ".join(words))
    rnd.shuffle(texts)
    return texts


def test_join_links_what_comparing_all_pairs_links(spark):
    texts = [*copy_groups(6, 60, 9), *copy_groups(7, 1, 150), None, "", " \n", "One", "one", "ONE", "two words", "É é", "é É"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    sets = [grams(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    wanted = components(range(len(texts)), links)
    docs = spark.createDataFrame([*rows, rows[0], (None, "one", 1, "x")], DOC_SCHEMA)
    found = near_duplicates(docs).collect()
    assert len(found) == len(texts) + 1  # the repeated row comes out for each of its copies
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), wanted[i]) for i, s in enumerate(sets)}
    assert near_duplicates(docs.limit(0)).count() == 0
