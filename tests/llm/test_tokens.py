"""Test that token ids and counts match the tokenizer libraries' output on unchunked text."""

from functools import cache
from random import Random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from freehold.llm.encoders import ByteLevelEncoder, Vocabulary, WordwiseEncoder
from freehold.llm.token_counts import count_tokens, encode_in_chunks
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, random_text

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\x1c\x85 ",
    *"'s 'll we l 12 ... İ ΟΔΟΣ e ́ ̧ 😀 汉字 ᄀ ᅡ ▁ <|endoftext|> <|startoftext|> <|ENDOFTEXT|> <s>".split(
        " "
    ),
    " " * 50,
    "ab" * 40,
    " some plain words",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3),
    min_size=30,
    max_size=150,
).map("".join)


@cache
def library(name: str):
    content = Vocabulary.read(name).content
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_proto=content).encode
    tokenizer = Tokenizer.from_buffer(content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str):
    return Vocabulary.read(name).encoder()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, derandomize=True, database=None, max_examples=120)
@given(text=TEXT_STRATEGY, chunk=st.integers(8, 90), overlap=st.integers(1, 8))
def test_chunked_encoding_and_fast_paths_match_reference_tokenizer(
    name, text, chunk, overlap
):
    expected = library(name)(text)
    assert [
        token
        for chunk_tokens in encode_in_chunks(encoder(name), text, chunk, overlap)
        for token in chunk_tokens
    ] == expected
    assert list(encoder(name).ids(text)) == expected
    assert list(encoder(name).counts([text, "", text])) == [
        len(expected),
        0,
        len(expected),
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_overlap_grows_for_very_long_word_then_shrinks(name):
    text = f"{random_text(Random(1), 500)} {'ab' * 1500} {random_text(Random(2), 4000)}"
    token_chunks = list(
        encode_in_chunks(encoder(name), text, chunk_chars=400, overlap_chars=80)
    )
    assert sum(token_chunks, []) == library(name)(text)
    assert max(map(len, token_chunks)) > 700 and max(map(len, token_chunks[-20:])) < 500


def test_fast_paths_are_selected_and_match_reference_across_unicode():
    assert [type(encoder(name)) for name in TOKENIZER_FILES[:2]] == [
        WordwiseEncoder,
        ByteLevelEncoder,
    ]
    characters = [
        chr(code_point) for code_point in [*range(0xD800), *range(0xE000, 0x110000, 29)]
    ]
    text = "".join(f"{character}'s" for character in characters)
    assert list(encoder(TOKENIZER_FILES[1]).ids(text)) == library(TOKENIZER_FILES[1])(
        text
    )


@pytest.mark.parametrize("character", " a")
def test_encodes_a_million_repeated_characters(character):
    text = character * 1_100_000 + "!"
    assert list(encoder(TOKENIZER_FILES[1]).ids(text)) == library(TOKENIZER_FILES[1])(
        text
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_tokenizer_on_edge_cases(spark, name):
    expected = [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        count_tokens(documents(spark, make_edge_case_rows()), Vocabulary.read(name)),
        expected,
    )


def test_handles_partition_containing_only_one_large_document(spark):
    counts = count_tokens(
        documents(spark, [(1, "word " * 20_000)]), Vocabulary.read(TOKENIZER_FILES[0])
    )
    assert_same_rows(counts, [(1, 100_000, 20_000)])
