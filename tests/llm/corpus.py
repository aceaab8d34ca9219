"""Small synthetic corpora for the tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "ka": "ka ki ku ta to mi na shi ro yu".split(),
    "or": "or und sch ein ber gen hau pf tz ä".split(),
    "el": "el la os ción ue rr illa ando mi ña".split(),
}

# The operators' intermediate and output column names, plus some names that need quoting.
CONFLICTING_COLUMNS = [
    *"row key hash lines cell size copies node found result best host score kept digest".split(),
    *("n_tokens", "n_lines", "a.b", "odd `name`"),
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(rng: random.Random, n_words: int, language: str = "ka") -> str:
    """Generate synthetic text averaging about 12 words per line."""
    return "".join(
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[language], k=rng.randint(1, 4)))
        + rng.choice(" " * 11 + "\n")
        for _ in range(n_words)
    ).strip()


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return edge-case document rows.

    Covers nulls in every column; empty, blank and very long texts; and duplicate IDs and rows.
    """
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 80, "or")
    long_text = generate_text(rng, 60_000)
    rows = [
        (n, generate_text(rng, 60, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*SYLLABLES_BY_LANGUAGE] * 8)
    ]
    rows += [
        (100, None, None, None),
        (101, "", "ka", "s0"),
        (102, " \t\n\r\x0b\x0c ", None, "s1"),
        (103, "12 + 34 = 46", "or", ""),
        (104, "naïve İstanbul ǅ 😀 漢字\x00\u00a0it's\u2028I'LL", None, "é"),
        (105, long_text, "ka", "s2"),
        (106, long_text + " more", "ka", "s2"),
        (107, "a" * 20_000, None, "s3"),
        (108, duplicate_text, "or", None),
        (-(2**63), duplicate_text, "or", "s0"),
        (2**63 - 1, duplicate_text, "or", "s1"),
        (None, duplicate_text, "or", "s1"),
        (None, generate_text(rng, 50, "el"), "el", "s1"),
        (109, generate_text(rng, 50, "el"), "el", "s1"),
        (109, generate_text(rng, 50, "ka"), "ka", "s1"),
        *[(110, generate_text(rng, 50, "el"), "el", "s3")] * 3,
        *[(None, None, None, None)] * 2,
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a ``documents`` DataFrame, padding missing trailing columns with nulls."""
    return spark.createDataFrame(
        [(*row, *[None] * (5 - len(row))) for row in rows], SCHEMA
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list, *overwritten_columns: str) -> None:
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in overwritten_columns
    ]
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in preserved_columns
    )
