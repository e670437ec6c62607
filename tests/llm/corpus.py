"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.sources.literals import literal_table

SYLLABLES = {
    "aa": "ka ri to na mu se lo pi ven dar".split(),
    "bb": "schü ber ung ei lich ach ge zu keit ö".split(),
    "cc": "ция ра но ли ско ве ду пе ми ты".split(),
}


def generate_text(seed: int, n_words: int = 120, language: str = "aa") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


LONG_TEXT = generate_text(0, 150_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two WORDS"),
    (6, "12 34 ?! \U0001f600"),
    (
        7,
        "It's l'été\u00a0\u00a0 ÉTÉ\u2003x\u0085y\x1cz\0 <|endoftext|>  <|endoftext|>a  \n\n b  ",
    ),
    (8, "日本語のテキスト、改行なし。" * 40),
    (9, "x" * 20_000),
    (10, LONG_TEXT),
    (11, generate_text(1)),
    (11, generate_text(1)),
    (11, generate_text(2)),
    (None, generate_text(3)),
    (None, generate_text(4)),
    (None, None),
    (-(2**63), generate_text(1)),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return literal_table(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with special characters, duplicate names or names operators use internally."""
    conflicting_names = [
        "a.b",
        "`",
        "twice",
        "twice",
        "_input0",
        "_salt",
        "_hash",
        *names,
    ]
    return df.select("*", *[F.lit(name).alias(name) for name in conflicting_names])


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
