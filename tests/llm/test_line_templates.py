"""Test boilerplate removal against hand-computed cases and a pure-Python reference. All names are synthetic."""

import math
import random
from collections import Counter, defaultdict

from keyloom.llm.line_templates import (
    TemplateTree,
    strip_templates,
    drop_template_lines,
)
from tests.comparing import as_dict, as_multiset
from tests.llm.texts import edge_case_rows, prose, words


def page(number: int) -> str:
    author, topic = words(number, 2)
    lines = [
        f"Posted by {author}{'x' * number} in the {topic}{'y' * number} section today",
        prose(number),
        "",
    ]
    footer = [
        f"Page {number} of 12, see http://example.org/{topic}",
        f"{number} 17 4.5",
        "Share  this",
    ]
    return "\n".join(lines + footer)


def test_wildcards_variable_fields_and_preserves_non_template_lines(documents):
    duplicates = [(100 + i, "A copied text\nkeeps its lines") for i in range(12)]
    rows = [
        *((i, page(i)) for i in range(12)),
        *duplicates,
        (200, "said again\n" * 12),
        *edge_case_rows(),
    ]
    stripped = strip_templates(documents(rows)).cache()

    templates = (
        "Posted by <*> in the <*> section today",
        "Page <*> of <*> see <*>",
        "Share this",
    )
    assert as_dict(stripped.filter("doc_id BETWEEN 0 AND 99")) == {
        i: (f"{prose(i)}\n\n{i} 17 4.5", 6, 3, templates) for i in range(12)
    }
    assert as_multiset(
        stripped.filter("n_dropped = 0").select("doc_id", "text")
    ) == Counter(rows[12:])


def test_similarity_threshold_limits_variable_tokens_in_long_lines(documents):
    variable_positions = {0: range(4, 40, 9), 1: range(2, 38, 3), 2: range(2, 40, 3)}
    assert [len(positions) for positions in variable_positions.values()] == [4, 12, 13]

    def make_line(kind: int, value: str) -> str:
        return " ".join(
            value if index in variable_positions[kind] else word
            for index, word in enumerate(words(kind, 40))
        )

    names = {doc_id: "x" * (doc_id + 1) for doc_id in range(10)}
    rows = [
        (doc_id, "\n".join(make_line(kind, name) for kind in variable_positions))
        for doc_id, name in names.items()
    ]
    assert as_dict(strip_templates(documents(rows))) == {
        doc_id: (make_line(2, name), 3, 2, (make_line(0, "<*>"), make_line(1, "<*>")))
        for doc_id, name in names.items()
    }


def test_preserves_columns_and_drops_boilerplate_only_documents(documents):
    rows = [
        (1, "Menu\nfirst"),
        (None, "Menu\nsecond"),
        (None, "third"),
        (3, "Menu\n"),
        (4, None),
        (5, " "),
    ]
    expected = documents(
        [(1, "first"), (None, "second"), (None, "third"), (4, None), (5, " ")]
    )
    actual = drop_template_lines(documents(rows), min_documents=3)
    assert actual.columns == expected.columns and as_multiset(actual) == as_multiset(
        expected
    )


def test_keep_first_preserves_first_text_and_its_exact_duplicates(documents):
    rows = [(None, "Menu\na"), (7, "Menu\nb"), (3, "Menu\nc"), (9, "Menu\nc")]
    stripped = strip_templates(documents(rows), min_documents=3, keep_first=True)
    assert as_dict(stripped.select("doc_id", "text")) == {
        None: "a",
        7: "b",
        3: "Menu\nc",
        9: "Menu\nc",
    }


def test_random_lines_match_reference(documents):
    rng, min_documents = random.Random(2), 4
    texts = [
        "\n".join(
            " ".join(
                rng.choices("abcdefg", [30, 9, 3, 1, 1, 1, 1], k=rng.randint(2, 6))
            )
            for _ in range(4)
        )
        for _ in range(250)
    ]
    texts_by_line = defaultdict(set)
    for text in texts:
        for line in text.split("\n"):
            texts_by_line[tuple(line.split())].add(text)
    support = Counter()
    for line, line_texts in texts_by_line.items():
        support.update(
            {
                (len(line), line[0], *field): len(line_texts)
                for field in enumerate(line[1:])
            }
        )

    def get_template(line: tuple) -> tuple | None:
        fields = [(len(line), line[0], *field) for field in enumerate(line[1:])]
        cutoff_support = sorted((support[field] for field in fields), reverse=True)[
            math.ceil(0.75 * len(line)) - 2
        ]
        constant_fields = tuple(
            field
            for field in fields
            if support[field] >= max(cutoff_support / 2, min_documents)
        )
        return constant_fields if cutoff_support >= min_documents else None

    texts_by_template = defaultdict(set)
    for line, line_texts in texts_by_line.items():
        texts_by_template[get_template(line)] |= line_texts
    dropped = {
        line
        for line in texts_by_line
        if get_template(line)
        and len(texts_by_template[get_template(line)]) >= min_documents
    }
    assert any(len(texts_by_line[line]) == 1 for line in dropped) and len(
        dropped
    ) < len(texts_by_line)

    tree = TemplateTree(leading_tokens=1, similarity=0.75)
    assert as_dict(
        strip_templates(documents(enumerate(texts)), min_documents, tree).select(
            "doc_id", "text"
        )
    ) == {
        doc_id: "\n".join(
            line for line in text.split("\n") if tuple(line.split()) not in dropped
        )
        for doc_id, text in enumerate(texts)
    }
