"""Byte-level BPE against the public tokenizer library, and exact round trips."""

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorflow.llm.tokens import SPLIT_PATTERN, ByteBpe, add_round_trip, add_texts, add_tokens, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("aabbe' \n1é", max_size=200))
def test_equals_library(ranks, reference, text):
    coder = ByteBpe(ranks)
    ids = coder.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
    assert coder.decode(ids) == text.encode()


def test_results_do_not_depend_on_the_table_of_known_pieces(ranks):
    small, large = ByteBpe(ranks, max_bytes=600), ByteBpe(ranks)
    texts = [f"some words {i} and others{i % 7}" for i in range(50)]
    assert [small.encode(t) for t in texts] == [large.encode(t) for t in texts]


def test_whole_table(spark, ranks, reference):
    texts = [None, "", "Hello there, it's 2024!", "é" * 3000, "a" * 200_000, "<|endoftext|> \x00 　 x", "one\n\n\ttwo  "]
    df = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id int, text string")
    got = add_texts(add_tokens(df, ranks), ranks).collect()
    assert len(got) == 14
    for row in got:
        text = row.text or ""
        assert bytes(row.decoded) == text.encode()
        if len(text) < 10_000:
            assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(text)
    assert add_tokens(df.limit(0), ranks).count() == 0
    both = {r.doc_id: r.coded for r in add_round_trip(df, ranks).collect()}
    assert all((both[r.doc_id].ids, both[r.doc_id].bytes) == (r.token_ids, r.decoded) for r in got)


def test_known_pieces_take_bounded_memory(ranks):
    coder = ByteBpe(ranks, max_bytes=50_000)
    for i in range(5_000):
        coder.encode(f"word{i} {'long' * (i % 50)}")
        assert len(coder.known) < 500
