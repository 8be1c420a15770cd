"""Test that BPE encoding matches tiktoken and that decoding is its exact inverse."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import bpe
from keyloom.llm.jobs import load_corpus_ranks, token_digests
from keyloom.llm.pair_merging import PairRanks, merge_pairs
from keyloom.llm.tables import read_corpus_table
from tests.comparing import as_dict, as_multiset
from tests.llm.texts import edge_case_rows


def make_reference_encoder(ranks: bpe.Ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks(spark) -> bpe.Ranks:
    return load_corpus_ranks(spark)


@settings(max_examples=100)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.lists(st.text("ab", min_size=5), min_size=1),
)
def test_merges_leftmost_lowest_rank_pair_first_for_any_ranking(tokens, pieces):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    for min_batch_size in range(1, len(pieces) + 2):
        merged = merge_pairs(
            [piece.encode() for piece in pieces], PairRanks(ranks), min_batch_size
        )
        assert [np.frombuffer(ids, "<u4").tolist() for ids in merged] == list(
            map(make_reference_encoder(ranks), pieces)
        )


def test_long_unsplit_piece_matches_tiktoken(ranks):
    piece = "".join(random.Random(8).choices("etaoinshrdlu", k=50_000))
    (merged,) = merge_pairs([piece.encode()], PairRanks(ranks))
    assert np.frombuffer(merged, "<u4").tolist() == make_reference_encoder(ranks)(piece)


def test_edge_case_texts_match_tiktoken_and_round_trip(documents, ranks):
    rng = random.Random(8)
    unicode_sample = "".join(
        chr(code) + rng.choice("'s a1")
        for code in range(0, 0x40000, 7)
        if code >> 11 != 27
    )
    texts = [
        "it's  HE'LL \r\n\n x\x1c\x85　 ",
        "<|endoftext|>",
        "日本語の文" * 300,
        "a" * 9_001,
        unicode_sample,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    encoded = bpe.encode(documents(rows), ranks).cache()
    reference_encoder = make_reference_encoder(ranks)
    assert as_multiset(encoded) == Counter(
        (doc_id, tuple(reference_encoder(text or ""))) for doc_id, text in rows
    )
    assert as_multiset(bpe.decode(encoded, ranks)) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_handles_invalid_utf8_and_null_token_ids(spark, ranks):
    # The text is deliberately invalid UTF-8.
    df = spark.sql(
        "SELECT 1 AS doc_id, string(X'61FF62') AS text, CAST(NULL AS array<int>) AS token_ids"
    )
    assert bpe.round_trip(df, ranks).first().decoded == "a�b".encode()
    assert as_dict(bpe.decode(df, ranks)) == {1: b""}


def test_sample_digests_match_tiktoken(spark, sample_dir, ranks):
    reference_encoder = make_reference_encoder(ranks)

    def compute_digests(text: str) -> tuple:
        ids = np.array(reference_encoder(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    texts = as_dict(
        read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert as_dict(token_digests(spark, sample_dir)) == {
        doc_id: compute_digests(text) for doc_id, text in texts.items()
    }
