"""Small tables of documents, with odd rows, and plain restatements of what words are."""

from __future__ import annotations

import random
import re

import pytest

SPACED = re.compile("[^\x20\x09-\x0d]+")
LETTERS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
NAMES = str.maketrans("0123456789", "ghijklmnop")  # words without digits, which count as numbers
KIND = "doc_id long, text string, source string, lang string, n_chars long, row_key string, lines int, host string"


def folded(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def prose(seed: int, words: int, vocabulary: int = 400, line: int = 12) -> str:
    """Made-up sentences, one on each line."""
    draw = random.Random(seed)
    drawn = [f"w{int(draw.paretovariate(0.7)) % vocabulary:x}é".translate(NAMES) for _ in range(words)]
    return "\n".join(" ".join(drawn[k : k + line]) + "." for k in range(0, words, line))


def table(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, source), with extra columns that use the operators' own names."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "s", "en", len(r[1] or ""), "x", 1, "y") for r in rows]
    return spark.createDataFrame(full, KIND)


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and blank texts, repeated rows and ids, control and wide characters, one long word, one long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\n "),
        (4, "one"),
        (4, "one"),
        (4, "another text under the same id"),
        (None, "a text without an id"),
        (None, None),
        (5, "nul\x00byte \x1c \x85 　 😀 É İ ß ﬁ é don't x'll 12,5"),
        (6, "x" * 70_000),
        (7, prose(7, 30_000)),
        (8, "same line here\n" * 6),
    ]
