"""Test window fingerprints and multi-index hashing against brute force, and leak detection on injected benchmark items."""

import math
import random
from collections import Counter

import pytest

from keyloom.llm.decontamination import (
    WINDOW_SIZES,
    LeakSearchConfig,
    flag_contaminated,
    drop_contaminated_documents,
)
from keyloom.llm.jobs import benchmark_leaks
from keyloom.llm.multi_index import generate_probe_masks, join_within_radius
from keyloom.llm.window_hashes import with_fingerprints
from tests.comparing import as_dict, as_multiset, connect_duckdb, values
from tests.llm.texts import edge_case_rows, prose, words

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_fingerprints_match_reference_simhash(frame):
    rng = random.Random(9)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(70)]

    def simhash(start: int, size: int) -> int:
        window = hashes[start : start + size]
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in window) > size
        )

    df = frame(
        "start int, hashes array<bigint>",
        [(start, hashes) for start in range(0, 70, 3)],
    )
    for start, fingerprints in as_dict(
        with_fingerprints(df, WINDOW_SIZES).drop("hashes")
    ).items():
        assert [value % 2**64 for value in fingerprints] == [
            simhash(start, size) for size in WINDOW_SIZES
        ]


@pytest.mark.parametrize("radius", range(12))
def test_probe_masks_cover_every_difference_within_radius(radius):
    rng = random.Random(radius)
    masks = set(generate_probe_masks(radius))
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(
            (block, difference >> 16 * block & 0xFFFF) in masks for block in range(4)
        )


@pytest.mark.parametrize("radius", [0, 2, 9])
def test_multi_index_join_matches_brute_force(frame, radius):
    rng = random.Random(radius)
    codes = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(200))]
    index = [(i % 3, code) for i, code in enumerate(codes)]
    probes = [
        (
            rng.randrange(4),
            code ^ sum(1 << bit for bit in rng.sample(range(64), n_flips)),
        )
        for code in codes
        for n_flips in range(radius + 3)
    ]
    expected = {
        (table, probe, code)
        for table, probe in probes
        for index_table, code in index
        if table == index_table and (probe ^ code).bit_count() <= radius
    }

    def to_signed_df(column: str, rows: list[tuple[int, int]]):
        rows = [(table, code - (code >> 63 << 64)) for table, code in rows]
        return frame(f"table int, {column} bigint", [*rows, (0, None), (None, 0)])

    pairs = join_within_radius(
        to_signed_df("fingerprint", probes), to_signed_df("indexed", index), radius
    )
    assert {
        (table, probe % 2**64, code % 2**64) for table, probe, code in pairs.collect()
    } == expected


def test_flags_copies_at_any_offset_but_not_fragments(documents, frame):
    items = dict(
        enumerate(
            words(seed, count) for seed, count in enumerate([8, 9, 14, 30, 58, 200])
        )
    )
    placements = {
        10 * item + index: (item, offset)
        for item in items
        for index, offset in enumerate([0, 1, 2, 3, 4090])
    }
    rows = [
        (
            doc_id,
            f"{prose(500 + doc_id, offset)} {', '.join(items[item]).upper()}\n{prose(77, offset % 2)}",
        )
        for doc_id, (item, offset) in placements.items()
    ]
    edited = (100, " ".join([*items[5][:100], "changed", *items[5][101:]]))
    clean = [
        (101, " ".join(items[4][:30])),
        (102, " ".join(reversed(items[3]))),
        (103, "short too"),
        *edge_case_rows(),
    ]
    benchmark = [
        *((item, " ".join(tokens)) for item, tokens in items.items()),
        (7, "too short"),
        (8, None),
        (None, ""),
    ]
    flagged = flag_contaminated(
        documents([*rows, edited, *clean]), frame(BENCHMARK_SCHEMA, benchmark * 2)
    ).cache()

    leaks = flagged.selectExpr("doc_id", "inline(leaks)").selectExpr(
        "* EXCEPT (similarity)", "round(similarity, 9)"
    )
    copies = {
        doc_id: (item, offset, len(items[item]), 1)
        for doc_id, (item, offset) in placements.items()
    }
    assert as_dict(leaks) == {100: (5, 0, 200, round(195 / 198, 9))} | copies
    assert as_multiset(flagged.filter("NOT contaminated")) == Counter(
        (doc_id, False, 0, ()) for doc_id, _ in clean
    )


@pytest.mark.parametrize(
    "search, min_recall",
    [
        (LeakSearchConfig(), 0.98),
        (LeakSearchConfig(5, 0.8), 1),
        (LeakSearchConfig(5, 0.5, radius=13), 1),
    ],
)
def test_near_duplicate_leaks_match_exhaustive_window_search(
    documents, frame, search, min_recall
):
    # Synthetic data: items, some overlapping or repetitive, and copies with words substituted, inserted or deleted.
    rng = random.Random(6)
    items = [words(seed, rng.randint(15, 70)) for seed in range(20)]
    items += [items[0][:12] + words(20, 30), words(21, 6) * 5]
    texts = []
    for i in range(440):
        copy = list(items[i % len(items)])
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(copy))
            copy[position : position + rng.randint(0, 4)] = words(
                rng.randrange(100, 999), rng.randint(0, 4)
            )
        texts.append((words(1000 + i, rng.randint(0, 9)) + copy) * rng.randint(1, 2))

    def count_shingles(tokens: list[str]) -> Counter:
        return Counter(
            zip(*(tokens[offset:] for offset in range(search.shingle_length)))
        )

    item_freq = Counter(shingle for item in items for shingle in count_shingles(item))
    expected = {}
    for item_id, item in enumerate(items):
        weights = {
            shingle: count * math.log1p(len(items) / item_freq[shingle])
            for shingle, count in count_shingles(item).items()
        }
        for doc_id, text in enumerate(texts):
            if weights.keys() & count_shingles(text):
                overlaps = (
                    count_shingles(text[start : start + len(item)]).keys() & weights
                    for start in range(len(text))
                )
                similarities = [
                    round(sum(map(weights.get, overlap)) / sum(weights.values()), 9)
                    for overlap in overlaps
                ]
                if max(similarities) >= search.min_similarity:
                    expected[doc_id, item_id, similarities.index(max(similarities))] = (
                        max(similarities)
                    )

    benchmark = frame(BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    flagged = flag_contaminated(
        documents(enumerate(map(" ".join, texts))), benchmark, search
    )
    leaks = flagged.selectExpr("doc_id", "inline(leaks)").collect()
    actual = {
        (leak.doc_id, leak.item_id, leak.first_word): leak.similarity for leak in leaks
    }
    assert len(leaks) == len(actual) >= min_recall * len(expected) > 100
    assert actual == pytest.approx({key: expected.get(key) for key in actual})


def test_short_items_match_only_in_full_and_across_chunk_boundaries(documents, frame):
    items = {
        count: [f"{word}{count}" for word in words(count, count)]
        for count in range(1, 8)
    }
    copies = [
        (count, " ".join(words(1, 4095) + item * 2).upper())
        for count, item in items.items()
    ]
    fragments = [
        (-count, " ".join(item[:-2] + item[-2:-1] * (count < 7)))
        for count, item in items.items()
    ]
    benchmark = frame(
        BENCHMARK_SCHEMA,
        [(count, " ".join(item) + "?") for count, item in items.items()],
    )
    leaks = flag_contaminated(documents(copies + fragments), benchmark).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert as_dict(leaks) == {count: (count, 1, 4095, count) for count in items}


def test_empty_benchmark_flags_no_documents(documents, frame):
    flagged = flag_contaminated(
        documents(edge_case_rows()), frame(BENCHMARK_SCHEMA, [])
    )
    assert as_multiset(flagged) == Counter(
        (doc_id, False, 0, ()) for doc_id, _ in edge_case_rows()
    )


def test_very_long_item_is_compared_once_per_position(documents, frame):
    item = words(3, 20_000)
    exact_copy, near_copy, half_copy = (
        " ".join(
            [
                *words(4, 7),
                *item[:100],
                *words(5, n_replaced),
                *item[100 + n_replaced :],
            ]
        )
        for n_replaced in (0, 2000, 10_000)
    )
    docs = documents([(1, exact_copy), (1, exact_copy), (2, near_copy), (3, half_copy)])
    flagged = flag_contaminated(docs, frame(BENCHMARK_SCHEMA, [(0, " ".join(item))]))
    actual = flagged.selectExpr("doc_id", "round(similarity, 3)", "leaks.first_word")
    assert as_multiset(actual) == Counter(
        [(1, 1, (7,)), (1, 1, (7,)), (2, 0.9, (7,)), (3, 0, ())]
    )


def test_finds_item_in_text_without_spaces(documents, frame):
    # Synthetic data: random Chinese characters.
    rng = random.Random(4)
    item, prefix, suffix = (
        "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(count))
        for count in (30, 13, 9)
    )
    docs = documents(
        [
            (1, f"note{prefix}{item[:11]}，{item[11:]}{suffix}"),
            (2, prefix + item[:15] + suffix),
        ]
    )
    flagged = flag_contaminated(docs, frame(BENCHMARK_SCHEMA, [(0, f"{item}。")]))
    assert as_multiset(flagged.select("doc_id", "leaks.first_word")) == Counter(
        [(1, (14,)), (2, ())]
    )


def test_sharded_index_matches_item_specific_lines_but_not_shared_instructions(
    documents, frame, as_if_large
):
    instruction = "answer each of the following questions with yes or no"
    benchmark = frame(
        BENCHMARK_SCHEMA,
        [(item, f"{instruction}\n{prose(item, 10)}") for item in range(2)],
    )
    clean = [(1, instruction), (1, instruction), (None, prose(5)), (2, None)]
    docs = documents([*clean, (1, prose(0, 10)), (None, prose(1, 10))])
    search = LeakSearchConfig(max_index_rows=80)
    assert as_multiset(
        drop_contaminated_documents(docs, benchmark, search)
    ) == as_multiset(documents(clean))


def test_sample_leaks_match_sql_substring_search(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        sql = "SELECT doc_id FROM documents SEMI JOIN benchmark ON contains(documents.text, benchmark.text)"
        expected = sorted(doc_id for (doc_id,) in connection.sql(sql).fetchall())
    assert (
        values(benchmark_leaks(spark, sample_dir).filter("contaminated"))
        == expected
        != []
    )
