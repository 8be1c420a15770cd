"""Synthetic texts for the corpus operator tests, built from random syllables rather than any real language."""

import random

CLASHING_NAMES = (
    *(
        "doc",
        "text_hash",
        "words",
        "lines",
        "bytes",
        "score",
        "fingerprint",
        "dropped",
        "leaks",
        "_key_0",
    ),
    *("leaf", "digest", "position", "links", "groups", "row", "rank", "ids"),
)

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvñ" for vowel in "aeiouéü"
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: int, count: int = 60) -> str:
    """Generate `count` random words, punctuated as sentences."""
    rng = random.Random(-seed)
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."]) for word in words(seed, count)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering null and blank texts, null ids, a duplicate row, a duplicate id and a very long text."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t"),
        (None, prose(1_000_004)),
        (None, None),
        (-5, prose(1_000_005)),
        (-5, prose(1_000_005)),
        (-6, "one \x00 \U0001f600"),
        (-6, "another"),
        (-7, prose(1_000_007, 30_000)),
    ]
