"""Tests that per-word encoding matches the `tokenizers` library's full-text token IDs."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_DOCS, generate_text, get_tokenizer_path
from tripledger.llm.tokenizing import WordEncoder

FRAGMENTS = [
    *" \n\t\r.,'!1aZéΣ日😀\u0301\u00a0\u0085\u2003\u3000\u1680\x00\x1f",
    *["  ", " ", "\n", "'s", "'ll", "the", "<|endoftext|>"],
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(request.param))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> WordEncoder:
    return WordEncoder(tokenizer)


def assert_same_ids(
    encoder: WordEncoder, tokenizer: Tokenizer, texts: list[str | None]
) -> None:
    encoded = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [encoded.row(i).tolist() for i in range(len(texts))] == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_matches_reference_tokenizer_on_arbitrary_text(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


def test_matches_reference_tokenizer_on_edge_cases(encoder, tokenizer):
    assert_same_ids(encoder, tokenizer, [text for _, text in EDGE_CASE_DOCS])


def test_cache_eviction_does_not_change_token_ids(tokenizer):
    small_cache_encoder = WordEncoder(tokenizer, remembered_ids=50)
    for seed in (1, 2, 1, 3):
        assert_same_ids(small_cache_encoder, tokenizer, [generate_text(seed, 100)])


def test_does_not_split_within_words_when_tokenizer_adds_prefix_space():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(WordEncoder(tokenizer), tokenizer, ["One, two.\nThree four"])


def test_does_not_split_on_spaces_when_tokenizer_merges_across_them():
    vocabulary = {"f": 0, " ": 1, "t": 2, "f ": 3}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("f", " ")]))
    assert_same_ids(WordEncoder(tokenizer), tokenizer, ["f t f f"])
