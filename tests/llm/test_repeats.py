"""Test the collection BWT against a naive suffix sort, and substring deduplication against brute-force window counts."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm.collection_bwt import sort_suffixes
from keyloom.llm.jobs import repeated_spans
from keyloom.llm.repeats import remove_duplicate_substrings
from tests.comparing import as_dict, as_multiset
from tests.llm.texts import edge_case_rows, prose


@settings(max_examples=60)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=14), min_size=1, max_size=8),
    st.sampled_from([2, 7, 1000]),
)
def test_sorts_suffixes_across_blocks_and_cleans_up_temp_files(
    tmp_path, strings, block_rows
):
    symbols = [symbol for string in strings for symbol in (*string, 0)]
    suffixes = sorted(
        (symbols[start : symbols.index(0, start)], start)
        for start in range(len(symbols))
    )
    actual = map(
        np.concatenate,
        zip(*sort_suffixes(np.array(symbols), tmp_path.as_uri(), block_rows)),
    )
    assert list(zip(*actual)) == [
        (symbols[start - 1], start, len(os.path.commonprefix([suffix, previous])))
        for (suffix, start), (previous, _) in zip(suffixes, [([], 0), *suffixes])
    ]
    assert list(tmp_path.iterdir()) == []


def brute_force_remove_duplicates(rows: list[tuple], length: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    expected = Counter()
    for doc_id, text in texts:
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed[start : start + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removed].tobytes()
        expected[
            doc_id, len(text), tuple((run[0], run[-1] + 1) for run in runs), kept_bytes
        ] += 1
    return expected


@pytest.mark.parametrize("length, max_group", [(400, 512), (48, 3), (21, 512)])
def test_removes_exactly_the_duplicated_bytes(documents, length, max_group):
    rng = random.Random(length)
    passage = prose(0, length)

    def make_text_with_excerpt(seed: int) -> str:
        start = rng.randrange(length)
        return (
            prose(seed, rng.randrange(9))
            + passage[start : start + rng.randint(length // 2, 2 * length)]
            + "é"
        )

    periodic_texts = [
        "=" * 3000,
        "ab" * length,
        "x" * length,
        "y" * (length + 1),
        prose(99, 9) * 30 + prose(98),
    ]
    rows = [
        *enumerate(
            [
                *map(make_text_with_excerpt, range(1, 70)),
                *periodic_texts,
                *[passage] * 5,
            ]
        ),
        *edge_case_rows(),
    ]
    assert as_multiset(
        remove_duplicate_substrings(documents(rows), length, max_group)
    ) == brute_force_remove_duplicates(rows, length)


def test_shorter_passages_are_reported_but_not_removed(documents):
    passage = prose(0, 200).encode("ascii", "ignore").decode()
    parts = [
        passage[start : start + size]
        for start, size in [(0, 199), (200, 200), (400, 399), (400, 400), (0, 400)]
    ]
    rows = [
        *enumerate(f"{marker}{part}{marker}" for part in parts[:4] for marker in "XY"),
        (9, parts[4]),
        *edge_case_rows(),
    ]
    actual = remove_duplicate_substrings(
        documents(rows), 400, passage_length=200
    ).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(row.removed), row.kept) for row in actual
    ) == brute_force_remove_duplicates(rows, 400)
    expected = Counter(
        row[:3] for row in brute_force_remove_duplicates(rows, 200).elements()
    )
    assert (
        Counter((row.doc_id, row.n_bytes, tuple(row.passages)) for row in actual)
        == expected
    )
    assert sorted(row.doc_id for row in actual if row.passages and not row.removed) == [
        -5,
        -5,
        2,
        3,
        9,
    ]


def test_repeated_spans_flags_passages_over_fifty_words_and_counts_all_bytes(
    spark, frame, tmp_path
):
    passages = [
        " ".join(f"é{count}{index}" for index in range(count))
        for count in (30, 50, 51, 90)
    ]
    rows = [
        *enumerate(
            f"{marker}{passage}{marker}" for passage in passages for marker in "XY"
        ),
        *edge_case_rows(),
    ]
    frame("doc_id bigint, text string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = repeated_spans(spark, str(tmp_path)).collect()

    reference_rows = brute_force_remove_duplicates(rows, 200).elements()
    expected = Counter(
        (doc_id, sum(stop - start for start, stop in spans))
        for doc_id, _, spans, _ in reference_rows
    )
    assert Counter((row.doc_id, row.n_passage_bytes) for row in actual) == expected
    assert sorted(row.doc_id for row in actual if row.has_repeated_passage) == [
        -5,
        -5,
        4,
        5,
        6,
        7,
    ]
    assert sorted(row.doc_id for row in actual if row.n_removed) == [6, 7]


def test_matches_do_not_span_documents_and_long_run_is_fully_removed(documents):
    halves = ["0123456789", "abcdefghij"]
    rows = enumerate([*halves, "".join(halves), "a" * 600_000 + "b"])
    assert as_dict(
        remove_duplicate_substrings(documents(rows), 16).select("doc_id", "kept")
    ) == {
        0: b"0123456789",
        1: b"abcdefghij",
        2: b"0123456789abcdefghij",
        3: b"b",
    }
