"""Test token alignment against a reference that encodes each full text with the libraries and intersects end offsets."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import col

from keyloom.llm import bpe
from keyloom.llm.alignment import align_tokens, count_pairs, score_links
from keyloom.llm.jobs import token_alignments, get_tokenizer_uri
from keyloom.llm.tables import read_corpus_table
from keyloom.llm.tokenisers import Tokeniser
from tests.comparing import as_multiset
from tests.llm.texts import edge_case_rows, prose

TOKENISER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenisers(spark) -> list[Tokeniser]:
    return [
        Tokeniser.read(spark, get_tokenizer_uri(name), specials_are_text=True)
        for name in TOKENISER_FILES
    ]


@pytest.fixture(scope="module")
def plain_alignment(spark):
    a_path, b_path = (
        get_tokenizer_uri(name).removeprefix("file://") for name in TOKENISER_FILES
    )
    a = tokenizers.Tokenizer.from_file(a_path)
    b = sentencepiece.SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    a_bytes = {
        rank: token
        for token, rank in bpe.read_ranks(
            spark, get_tokenizer_uri("byte_bpe_50k.tiktoken")
        ).items()
    }
    b_bytes = [
        b.id_to_piece(token).replace("▁", " ").encode() for token in range(len(b))
    ]
    for byte in range(256):
        b_bytes[b.piece_to_id(f"<0x{byte:02X}>")] = bytes([byte])

    def group_tokens(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        sides = [
            (a.encode(" " + text, add_special_tokens=False).ids, a_bytes),
            (b.encode(text), b_bytes),
        ]
        token_bytes = [
            [id_to_bytes[token] for token in ids] for ids, id_to_bytes in sides
        ]
        if any(
            b"".join(side_bytes) != b" " + text.encode() for side_bytes in token_bytes
        ):
            return []
        ends = [list(accumulate(map(len, side_bytes))) for side_bytes in token_bytes]
        boundaries = set(ends[0]) & set(ends[1])
        groups = [[[]], [[]]]
        for (ids, _), side_ends, side_groups in zip(sides, ends, groups):
            for token, end in zip(ids, side_ends):
                side_groups[-1].append(token)
                side_groups += [[]] * (end in boundaries)
        return list(zip(*groups))[:-1]

    def align(rows: list[tuple]) -> list[tuple]:
        grouped = [group_tokens(text) for _, text in rows]
        links = [Counter() for _ in rows]
        for doc_links, groups in zip(links, grouped):
            for a_ids, b_ids in groups:
                for a_id in set(a_ids):
                    for b_id in set(b_ids):
                        doc_links[a_id, b_id] += a_ids.count(a_id) * b_ids.count(b_id)
        counts = Counter(pair for doc_links in links for pair in doc_links)
        max_counts = defaultdict(int)
        for (a_id, _), count in counts.items():
            max_counts[a_id] = max(max_counts[a_id], count)
        return [
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                doc_links.total(),
                sum(
                    n_links
                    for pair, n_links in doc_links.items()
                    if counts[pair] == max_counts[pair[0]]
                ),
                sum(n_links * counts[pair] for pair, n_links in doc_links.items()),
                ";".join(
                    "|".join(",".join(map(str, ids)) for ids in group)
                    for group in groups
                ),
            )
            for (doc_id, _), groups, doc_links in zip(rows, grouped, links)
        ]

    return align


@pytest.mark.parametrize("max_broadcast_pairs", [1_000_000, 300, 0])
def test_edge_case_alignments_match_reference(
    documents, tokenisers, plain_alignment, max_broadcast_pairs
):
    # Synthetic data: runs where the token boundaries stay misaligned, special tokens and text that does not round-trip.
    rng = random.Random(12)
    runs = [
        f"{prose(1, 5)} {prefix}{unit * 3000}"
        for unit in ("a", "!", "ab", " ", "\n", ".")
        for prefix in ("", "x")
    ]
    special_texts = [
        "a <|endoftext|> b <s>",
        "block ▁ inside",
        " ",
        "  two",
        "end  ",
        "ﬁ\r\n",
        "中文 😀",
    ]
    special_texts.append("".join(chr(rng.randrange(32, 0x2500)) for _ in range(2000)))
    rows = [
        *enumerate([*runs, *special_texts, *map(prose, range(30))]),
        *edge_case_rows(),
    ]

    expected = plain_alignment(rows)
    assert any(n_links > 100 * (n_a + n_b) for _, n_a, n_b, _, n_links, *_ in expected)
    scored = score_links(
        align_tokens(documents(rows), *tokenisers), max_broadcast_pairs
    )
    assert as_multiset(scored.selectExpr("* EXCEPT (groups)", "groups")) == Counter(
        expected
    )


def test_batch_with_only_tokenless_texts_returns_zero_counts(frame, tokenisers):
    # The last text is deliberately invalid UTF-8.
    docs = frame(
        "doc_id bigint, text binary",
        [(1, None), (2, b""), (3, "▁".encode()), (4, b"a\xff")],
    )
    scored = score_links(
        align_tokens(docs.withColumn("text", col("text").cast("string")), *tokenisers)
    )
    assert as_multiset(scored) == Counter(
        (doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id in (1, 2, 3, 4)
    )


def test_count_pairs_counts_once_per_document_and_marks_all_ties_as_best(frame):
    links = [
        [(1, 7, 50), (1, 8, 1)],
        [(1, 8, 1), (1, 9, 1)],
        [(1, 9, 2), (2, 7, 1)],
        [],
    ]
    aligned = frame("links array<struct<a_id: int, b_id: int, n_links: bigint>>", links)
    assert set(as_multiset(count_pairs(aligned))) == {
        (1, 7, 1, False),
        (1, 8, 2, True),
        (1, 9, 2, True),
        (2, 7, 1, True),
    }


def test_sample_alignments_match_reference(spark, sample_dir, plain_alignment):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*counts, groups and sha256(groups.encode()).hexdigest())
        for *counts, groups in plain_alignment(rows)
    ]
    assert as_multiset(token_alignments(spark, sample_dir)) == Counter(expected)
