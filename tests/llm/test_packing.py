"""Test that best-fit packing matches an exhaustive window search and that packed sequences round-trip all token ids."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from keyloom.llm.jobs import packed_pieces, get_tokenizer_uri
from keyloom.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenise_and_chunk,
    place_pieces,
)
from keyloom.llm.tables import read_corpus_table
from keyloom.llm.tokenisers import Tokeniser
from tests.comparing import as_multiset
from tests.llm.texts import edge_case_rows, prose

TOKENISER_FILE = "word_bpe_49k.json"
END, PAD = 1, 49407


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    """Return the expected ``doc_id``, ``start``, ``length``, ``doc_tokens`` and packed token ids of each chunk."""
    tokeniser = tokenizers.Tokenizer.from_file(
        get_tokenizer_uri(TOKENISER_FILE).removeprefix("file://")
    )
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokeniser.encode(text or "", add_special_tokens=False).ids, END], "<u4"
        )
        windows = (
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )
        chunks += [
            (doc_id, start, len(window), len(ids), window.tobytes())
            for start, window in windows
        ]
    return chunks


def contiguous_sequence_sizes(placed: list) -> list[int]:
    by_sequence = defaultdict(list)
    for piece in placed:
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    sizes = []
    for pieces in by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        *starts, size = accumulate(lengths, initial=0)
        assert list(offsets) == starts
        sizes.append(size)
    return sizes


@settings(max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_picks_tightest_window_and_opens_new_one_only_if_none_fits(case):
    capacity, lengths = case
    used_by_window: dict[int, int] = {}
    for index, (length, window, offset) in enumerate(
        zip(lengths, *pack_best_fit(lengths, capacity), strict=True)
    ):
        assert offset == max(
            (used for used in used_by_window.values() if used + length <= capacity),
            default=0,
        )
        assert used_by_window[window] == offset if offset else window == index
        used_by_window[window] = offset + length


@pytest.mark.parametrize("capacity, windows_per_shard", [(2048, 512), (100, 4)])
def test_sequences_contain_every_token_exactly_once(
    spark, documents, capacity, windows_per_shard
):
    texts = [prose(key, 3 * key) for key in range(60)] + [
        "a " * (capacity + delta) for delta in (-2, -1, 0)
    ]
    rows = [*enumerate([*texts, "<|endoftext|> ΟΔΟΣ İ"]), *edge_case_rows()]
    pieces = tokenise_and_chunk(
        documents(rows),
        Tokeniser.read(spark, get_tokenizer_uri(TOKENISER_FILE)),
        END,
        capacity,
    )
    placed = place_pieces(pieces, capacity, windows_per_shard)
    assert as_multiset(placed.drop("sequence_id", "offset")) == Counter(
        reference_chunks(rows, capacity)
    )
    assert max(contiguous_sequence_sizes(placed.collect())) == capacity

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(placed, PAD, capacity).collect()
    }
    for piece in placed.collect():
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets and sequence.packed_ids[
            4 * piece.offset :
        ].startswith(piece.packed_ids)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(frame):
    rows = [(1, 2, 1, b"\xff\0\0\0"), (1, 0, 2, b"\2\0\0\0" * 2), (2, 0, 4, b"\0" * 16)]
    placed = frame(
        "sequence_id bigint, offset bigint, length bigint, packed_ids binary", rows
    )
    assert set(as_multiset(assemble_sequences(placed, 9, 8))) == {
        (1, 3, (0, 2), np.array([2, 2, 255, 9, 9, 9, 9, 9], "<u4").tobytes()),
        (2, 4, (0,), b"\0" * 16),
    }


def test_packing_is_best_fit_decreasing_regardless_of_partitioning(frame, as_if_large):
    pieces = frame(
        "doc_id bigint, length bigint", enumerate([2, 3, 7, 5, 5, 8])
    ).withColumn("start", lit(0))
    with_extra_columns = pieces.withColumns(
        dict.fromkeys(["row", "rank", "shard", "offset"], lit("extra"))
    )
    for partitioned in (
        with_extra_columns.coalesce(1),
        with_extra_columns.repartition(5),
    ):
        placed = (
            place_pieces(partitioned, capacity=10)
            .filter("rank = 'extra'")
            .select("doc_id", "sequence_id", "offset")
        )
        assert set(as_multiset(placed)) == {
            (5, 1, 0),
            (0, 1, 8),
            (2, 2, 0),
            (1, 2, 7),
            (3, 3, 0),
            (4, 3, 5),
        }
    with pytest.raises(ValueError, match="from 1 to 7"):
        place_pieces(pieces, capacity=7)


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    duplicates = spark.range(3000).selectExpr(
        "bigint(NULL) AS doc_id", "0L AS start", "1L AS length"
    )
    assert (
        sorted(
            contiguous_sequence_sizes(
                place_pieces(duplicates, capacity=128, windows_per_shard=1).collect()
            )
        )
        == [125] * 24
    )


def test_sample_documents_are_fully_packed_with_little_padding(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    placed = packed_pieces(spark, sample_dir).collect()
    expected = (
        (*span, zlib.crc32(ids), doc_tokens)
        for *span, doc_tokens, ids in reference_chunks(rows, 2048)
    )
    assert Counter(piece[:5] for piece in placed) == Counter(expected)
    sizes = contiguous_sequence_sizes(placed)
    assert max(sizes) == 2048 and sum(sizes) > 0.995 * 2048 * len(sizes)
