"""Token ids equal to those of the tokenizers library, and texts that come back unchanged."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmetrics.llm import tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def codec():
    with open(VOCABULARY, encoding="utf-8") as file:
        return tokens.BytePairCodec(file.read())


CODEC = tokens.BytePairCodec(open(VOCABULARY, encoding="utf-8").read())
PARTS = st.sampled_from(["the", "ing", "'s", "'", " ", "  ", "\n", "\t", "\x1c", "\x85", "é", "1", "²", "日本", "😀", "-", "<|endoftext|>"])


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=40), st.lists(PARTS, max_size=25).map("".join)))
def test_ids_and_text_equal_the_library(text):
    ids = CODEC.encode(text)
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert CODEC.decode(ids) == LIBRARY.decode(expected, skip_special_tokens=False) == text


@pytest.mark.parametrize("letters", ["a", "ab", "estrni", "-=", "thein"])
def test_runs_longer_than_the_window(codec, letters):
    chance = np.random.default_rng(len(letters))
    text = "".join(chance.choice(list(letters), 6 * codec.lookahead + 11))
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_broken_characters_become_replacements(codec):
    ids = codec.encode("日本😀")
    assert codec.decode(ids[4:]) == LIBRARY.decode(np.frombuffer(ids[4:], "<u4").tolist(), skip_special_tokens=False)


def test_documents_keep_their_rows_and_columns(odd_documents, no_documents):
    found = tokens.encode_documents(odd_documents, VOCABULARY)
    assert found.columns == odd_documents.columns
    for row in found.collect():
        assert row.encoded.decoded == (row.text or "")
        assert row.encoded.n_tokens == len(row.encoded.token_ids) // 4
    assert tokens.encode_documents(no_documents, VOCABULARY).count() == 0


def test_results_come_in_small_frames(codec):
    texts = pd.Series([f"text {n}" for n in range(1000)])
    frames = list(tokens.encoded_frames(codec, iter([texts, texts[:0], texts[:3]])))
    assert max(map(len, frames)) <= 256
    assert [text for frame in frames for text in frame.decoded] == [*texts, *texts[:3]]
