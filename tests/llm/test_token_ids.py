"""Cached token ids equal those of the tokenizers library on whole texts."""

import os
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidewater.llm.token_ids import encoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
texts = st.text(st.one_of(st.sampled_from("aéßÉ Ñ\n\t'.,!_#|<>I\x1c\xa0 ́Σς中9½𝒜"), st.characters(exclude_categories=["Cs"])), max_size=40)


@cache
def library(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def whole(name, text):
    return library(name).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=400, deadline=None)
@given(text=texts)
def test_equals_the_library(name, text):
    assert np.frombuffer(encoder(tokenizer_file(name)).encode(text), "<u2").tolist() == whole(name, text)


@pytest.mark.parametrize("name", FILES)
def test_real_documents(name, spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("text").collect()
    for row in rows:
        assert np.frombuffer(encoder(tokenizer_file(name)).encode(row.text or ""), "<u2").tolist() == whole(name, row.text or "")
