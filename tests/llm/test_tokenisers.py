"""Test cached word-level encoding against each tokeniser library's encoding of the full text."""

import pyarrow as pa
import pytest
import regex
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm.jobs import get_tokenizer_uri
from keyloom.llm.tokenisers import Tokeniser, CachingEncoder

# Synthetic fragments that could make a token span a split point, or make a word's encoding depend on its context.
FRAGMENTS = [
    *"aZé9..,'Σİß",
    *(
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u180e",
        "\u2003",
        "\u3000",
    ),
    *(
        "\u0301",
        "▁",
        "\u1100",
        "\u1161",
        "😀",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<s>",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
    min_size=1,
    max_size=20,
)


@pytest.fixture(scope="module")
def tokenisers(spark) -> list[Tokeniser]:
    files = {
        "byte_bpe_50k.json": True,
        "word_bpe_49k.json": False,
        "piece_bpe_32k.model": True,
    }
    return [
        Tokeniser.read(spark, get_tokenizer_uri(name), specials_are_text=as_text)
        for name, as_text in files.items()
    ]


@pytest.mark.parametrize("max_bytes", [500, 1 << 20])
def test_splitting_and_caching_words_preserves_token_ids(tokenisers, max_bytes):
    encoder = CachingEncoder(tokenisers, max_bytes)
    models = [tokeniser.open() for tokeniser in tokenisers]
    assert encoder.cuts_texts

    @settings(max_examples=200)
    @given(TEXTS)
    def assert_encodings_match(texts):
        actual = encoder.encode(pa.array([b"skipped", *map(str.encode, texts)])[1:])
        assert [ids.to_pylist() for ids in actual] == [
            model.encode(texts) for model in models
        ]

    assert_encodings_match()


def test_no_sentencepiece_token_spans_a_split_point(tokenisers):
    pieces = [
        piece.decode(errors="replace") for piece in tokenisers[2].open().spellings()
    ]
    assert [
        piece for piece in pieces if regex.search(r"\S[ \n]|\p{L}[.,]", piece)
    ] == []


def test_encoding_matches_for_any_character_next_to_a_split_point(tokenisers):
    characters = map(chr, [*range(0x380), *range(0x2000, 0x2070)])
    texts = [
        f"a{character}.{character},{character} {character}\n{character}  a"
        for character in characters
    ]
    actual = CachingEncoder(tokenisers).encode(pa.array(map(str.encode, texts)))
    assert [ids.to_pylist() for ids in actual] == [
        tokeniser.open().encode(texts) for tokeniser in tokenisers
    ]


def test_texts_are_not_split_when_tokens_span_words():
    model = tokenizers.Tokenizer(
        tokenizers.models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])
    )
    encoder = CachingEncoder([Tokeniser(model.to_str().encode())])
    assert not encoder.cuts_texts
    assert encoder.encode(pa.array([b"eee e", b""]))[0].to_pylist() == [
        [0, 0, 2, 0],
        [],
    ]
