"""Test license scanning against an unfiltered join, reference SQL and hand-computed cases."""

import random
import re
from collections import Counter
from fractions import Fraction
from importlib import resources
from itertools import pairwise

from keyloom.llm.jobs import document_licenses
from keyloom.llm.license_notices import NOTICES, Notice
from keyloom.llm.licenses import match_notices, scan_licenses
from tests.comparing import as_dict, assert_matches_sql, as_multiset
from tests.llm.texts import edge_case_rows, prose


def test_filters_keep_every_block_meeting_containment_threshold(documents):
    rng = random.Random(1)

    def random_text(max_words: int) -> str:
        return " ".join(
            rng.choices(
                "abcdef", weights=[8, 5, 3, 2, 1, 1], k=rng.randint(0, max_words)
            )
        )

    notices = [Notice("label", "family", random_text(14)) for _ in range(12)]
    texts = ["\n\n".join(random_text(30) for _ in range(3)) for _ in range(60)]
    expected = Counter(
        (
            doc_id,
            block_index,
            notice_index,
            len(notice_bigrams & set(pairwise(block.split()))) / len(notice_bigrams),
        )
        for doc_id, text in enumerate(texts)
        for block_index, block in enumerate(re.split(r"\n\n", text))
        for notice_index, notice_bigrams in enumerate(
            set(pairwise(notice.text.split())) for notice in notices
        )
        if notice_bigrams
        and Fraction(
            len(notice_bigrams & set(pairwise(block.split()))), len(notice_bigrams)
        )
        >= Fraction(7, 10)
    )
    matches = match_notices(documents(enumerate(texts)), notices, 0.7)
    assert (
        len(expected) > 100
        and as_multiset(matches.select("doc_id", "block", "notice", "containment"))
        == expected
    )


def test_labels_documents_by_phrase_and_notice_and_handles_edge_cases(documents):
    lgpl_text = next(
        notice.text
        for notice in NOTICES
        if "free software" in notice.text and notice.label == "lgpl"
    )
    reworded = NOTICES[3].text.replace("person", "human")
    texts = [
        "MIT\nlicense; cc-by CC BY",
        "mit licenses, MİT license",
        lgpl_text,
        reworded,
    ]
    rows = [
        *enumerate(texts),
        (4, prose(4, 20_000) + " Licensed under CC BY-NC 4.0."),
        *edge_case_rows(),
    ]
    scanned = scan_licenses(documents(rows)).cache()

    assert as_dict(scanned.filter("doc_id >= 0")) == {
        0: (6, 3, 0, 4, "cc-by,mit", "cc-by,mit", 0),
        1: (4, 0, None, None, "", "", 0),
        2: (28, 0, None, None, "", "lgpl", 1),
        3: (29, 0, None, None, "", "mit", 25 / 27),
        4: (20_007, 1, 20_002, 20_002, "cc-by", "cc-by,cc-by-nc", 1),
    }
    assert as_multiset(scanned.select("doc_id")) == Counter(
        (doc_id,) for doc_id, _ in rows
    )
    assert as_dict(scanned.filter("doc_id = -1")) == {-1: (0, 0, None, None, "", "", 0)}


def test_sample_phrases_match_sql(spark, sample_dir):
    sql = resources.read_text("keyloom.llm", "sql/license_phrases.sql")
    assert (
        assert_matches_sql(
            document_licenses(spark, sample_dir).drop("labels", "score"),
            sql,
            sample_dir,
        )
        > 0
    )
