"""Token ids against the tokenizer library, and the way back to the text."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.llm.byte_pairs import (PATTERN, BytePairEncoder, read_ranks, token_id_digests, with_decoded_bytes,
                                     with_token_ids)


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(ranks_path):
    with open(ranks_path, "rb") as f:
        return read_ranks(f.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder(ranks):
    return BytePairEncoder(ranks)


@pytest.mark.parametrize("text", [
    "", " ", "   ", "a  b", "a   b  ", "\n\n x\t y \x1c z\x85　 w", "it's we'LL 'tis  's", "naïve 東京都 🙂🙂 ١٢٣",
    "<|endoftext|> is plain text here", "ab" * 5000, "aaaaaaaaaaaaaaab" * 300, " " * 3000 + "x", "\u0301\u200b\u00ad\u2003 \u3000x"])
def test_equals_the_library(encoder, library, text):
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aeinorst ABC'’.,!0123é東\n\t\x1c "), max_size=60) | st.text(max_size=40))
def test_any_text_equals_the_library(encoder, library, text):
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_small_vocabulary_needs_steps_back():
    """``abc`` starts with the longest token ``ab``, but merging joins ``bc`` first."""
    singles = {bytes([b]): b for b in range(256)}
    encoder = BytePairEncoder(singles | {b"bc": 300, b"ab": 301, b"abcd": 302})
    assert np.frombuffer(encoder.encode("abc"), "<u4").tolist() == [ord("a"), 300]


def test_very_long_texts_are_cut_without_a_trace(encoder, library):
    text = "two  words, and\n\nmore   " * 60_000
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_missing_bytes_are_refused():
    with pytest.raises(ValueError, match="lacks single bytes"):
        read_ranks(b"YQ== 0\n")


def test_odd_rows_round_trip(spark, ranks_path):
    rows = [(1, "Grüße  an\nalle", "kept"), (2, None, None), (3, "", ""), (1, "Grüße  an\nalle", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = with_decoded_bytes(with_token_ids(docs, ranks_path), ranks_path).collect()
    assert sorted(bytes(r.decoded).decode() for r in out) == ["", "", "Grüße  an\nalle", "Grüße  an\nalle"]
    both = with_token_ids(docs.withColumn("decoded", F.lit(1)), ranks_path, decode=True)
    assert both.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert sorted(bytes(r.decoded).decode() for r in both.collect()) == ["", "", "Grüße  an\nalle", "Grüße  an\nalle"]
    empty = with_decoded_bytes(with_token_ids(docs.limit(0), ranks_path), ranks_path)
    assert empty.collect() == []


def test_digests_of_documents(spark, data_dir, library):
    folder = os.path.join(data_dir, "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in token_id_digests(spark, folder).collect():
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
