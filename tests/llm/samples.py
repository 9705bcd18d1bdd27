"""Small test corpora. All texts are synthetic, including the garbled ones."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, plus one that looks like a nested field path.
CONFLICTING_COLUMN_NAMES = (
    "block size spans row words score kept host ids length meta.url".split()
)

LONG_TEXT = " ".join(f"w{i * i % 99_991}x{i % 7}" for i in range(30_000))

# Longer than any chunk or block of text that a single task receives.
HUGE_TEXT = " ".join(f"h{i}-{i * 7919 % 10**12:012}" for i in range(230_000))

# Word pairs crafted to collide under the fast hash. These are not real passwords.
HASH_COLLISION_PAIRS = [
    ("password{a#aaaga#Bwd-/#S", "password{a#jaaga#Bw[-/#S"),
    ("passwordy@!'[[e/&_~x@@:p", "password~~*~tr~~!!u!')!!"),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two words",
    "two\u00a0words",
    "Été ÉTÉ été 😀 \x00 \ufeff",
    "a" * 700,
    "ab " * 300,
    "日本語のテキスト。" * 40,
    "x" * 20_000 + " y z",
    LONG_TEXT,
]


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"wörd{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [random_text(rng, 1)] * rng.randrange(2)
    return " ".join(words)


def assign_random_ids(texts: list[str | None], seed: int = 0) -> dict[int, str | None]:
    """Key the texts by unique random ids, which may be negative."""
    return dict(zip(random.Random(seed).sample(range(-50, 5_000), len(texts)), texts))


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame from rows or a dict by id, adding columns that clash with internal ones."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(rows, schema).coalesce(2).withColumns(extra_columns)


def make_messy_table(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build the same corpus as :func:`table`, plus duplicate rows, duplicate ids and a null id."""
    rows = list(texts.items())
    null_text_rows = [(doc_id, None) for doc_id, _ in rows[:3]]
    return table(spark, [*rows, *rows[:4], *null_text_rows, (None, rows[-1][1])])
