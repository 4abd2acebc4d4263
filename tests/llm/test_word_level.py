"""Decontamination, token counts and quality rules against plain versions of the same rules."""

import os
import random
import re

import pandas as pd
import pytest

from tillroll.llm.decontamination import ItemScanner, find_contamination, plain_words
from tillroll.llm.quality_rules import apply_quality_rules, measure_text
from tillroll.llm.token_counts import TokenCounter, load_tokenizer, with_token_counts
from tillroll.llm.wordhash import span_hashes, word_spans

DOC_SCHEMA = "doc_id long, text string, source string, overlap_note string"


def brute_hits(text, items, width=13):
    words, hit, found = plain_words(text), set(), set()
    for key, item in items:
        item = plain_words(item)
        n = min(width, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if item else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(key)
    return len(hit), found


@pytest.mark.parametrize("letters", ["a b", "a b c d"])
def test_scanner_finds_what_comparing_all_windows_finds(letters):
    rnd = random.Random(3)
    for _ in range(400):
        items = [(str(i), " ".join(rnd.choices(letters.split(), k=rnd.randint(0, 40)))) for i in range(3)]
        text = " ".join(rnd.choices(letters.split(), k=rnd.randint(0, 30)) + items[0][1].split()[2:30])
        ranges, found = ItemScanner(items).scan(plain_words(text))
        assert (sum(b - a for a, b in ranges), found) == brute_hits(text, items)


def test_contamination_with_odd_rows(spark):
    passage = "What is the seventh word of a question that asks for its own seventh word?"
    docs = spark.createDataFrame([
        (1, f"Zuvor,\n{passage.upper()} é", "a", "x"), (2, None, None, None), (3, "", "a", None),
        (4, "what is the seventh word", "b", None), (1, f"Zuvor,\n{passage.upper()} é", "a", "x")], DOC_SCHEMA)
    items = spark.createDataFrame([(7, passage), (8, None), (None, "x"), (9, "..."), (7, passage)],
                                  "item_id long, text string")
    rows = find_contamination(docs, items).orderBy("doc_id").collect()
    assert [(r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in rows] == [
        (17, 15, ["7"]), (17, 15, ["7"]), (0, 0, []), (0, 0, []), (5, 0, [])]
    span = rows[0].overlap.spans[0]
    assert rows[0].text[span.start:span.end] == passage.upper()[:-1]
    assert find_contamination(docs, items.limit(0)).where("overlap.n_hit > 0").count() == 0
    assert find_contamination(docs.limit(0), items).count() == 0
    # Blocks so small that every item gets an automaton of its own.
    blocks = find_contamination(docs, items, block_chars=10).orderBy("doc_id").collect()
    assert [r.overlap for r in blocks] == [r.overlap for r in rows]


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_encoding_whole_texts():
    with open(tokenizer_path(), "rb") as f:
        tokenizer = load_tokenizer(f.read())
    parts = ["a", "the", "  ", " ", "\n", "\n\n", "\t", "'re", "'", "l", "<|endoftext|>", "<|endof", "text|>", "é",
             "漢字", "🙂", "12", "!!", " ", "　", " word", "don't", "\x1c", "x" * 30, " " * 90]
    rnd = random.Random(5)
    tiny, usual = TokenCounter(tokenizer, 60, 12), TokenCounter(tokenizer)
    for _ in range(1500):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 80)))
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        assert tiny.count(text) == usual.count(text) == whole
    long = "漢字かな" * 40_000 + "x" * 90_000 + " end"
    assert usual.count(long) == len(tokenizer.encode(long, add_special_tokens=False))


def test_token_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a", None), (2, "", "a", None), (3, "two words", None, None)], DOC_SCHEMA)
    counted = with_token_counts(docs, tokenizer_path()).orderBy("doc_id").collect()
    assert [r.n_tokens for r in counted] == [0, 0, 2]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counts():
    rnd = random.Random(8)
    for _ in range(500):
        text = "".join(rnd.choices(["a ", "b ", "é ", "漢字\n", "\n", " \n", "a b c\n", "#x ", "<> ", "\t", "\x0b"],
                                   k=rnd.randint(0, 40)))
        assert measure_text(text.encode()) == plain_measures(text)


def test_hashes_do_not_depend_on_blocks(monkeypatch):
    from tillroll.llm import wordhash
    text = b"alpha beta  gamma " * 9000 + b"y" * 70_000 + b" alpha"
    import numpy as np
    raw = np.frombuffer(text, dtype=np.uint8)
    whole = span_hashes(raw, *word_spans(raw))
    assert len(set(whole.tolist())) == 4 and whole[0] == whole[-1]
    monkeypatch.setattr(wordhash, "BLOCK", 1 << 17)
    monkeypatch.setattr(wordhash, "_tables", {})
    blocks = span_hashes(raw, *word_spans(raw))
    short = np.arange(len(whole)) != len(whole) - 2  # the long word's hash depends on the block size
    assert (whole == blocks)[short].all()


def test_hosts_decide_on_soft_failures(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    noisy = " ".join(f"word{i}*" for i in range(60))
    rows = [(i, noisy if i < 190 else clean, "bad", None) for i in range(200)]
    rows += [(1000 + i, noisy if i == 0 else clean, f"good{i % 9}", None) for i in range(180)]
    rows += [(2000, None, None, None), (2001, "", None, None), (2002, noisy, "single", None)]
    verdicts = apply_quality_rules(spark.createDataFrame(pd.DataFrame(rows), DOC_SCHEMA))
    kept = {r.doc_id: r.kept for r in verdicts.collect()}
    assert len(kept) == len(rows)
    assert not any(kept[i] for i in range(190)) and all(kept[i] for i in range(190, 200))
    assert all(kept[1000 + i] for i in range(180))
    assert not kept[2000] and not kept[2001]


def test_soft_failures_reject_by_severity_and_host(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    noisy, mild, severe = (" ".join(f"word{i}{'*' * n if i < k else ''}" for i in range(60)) for n, k in ((1, 30), (1, 8), (20, 60)))
    rows = [(100 * host + i, noisy if i < 18 else mild if i == 18 else clean, f"usual{host}", None)
            for host in range(10) for i in range(100)]
    rows += [(5000 + i, severe if i == 0 else mild if i == 1 else clean, "good", None) for i in range(100)]
    kept = {r.doc_id: r.kept for r in apply_quality_rules(spark.createDataFrame(pd.DataFrame(rows), DOC_SCHEMA)).collect()}
    assert {doc for doc, stays in kept.items() if not stays} == {100 * host + i for host in range(10) for i in range(18)} | {5000}
