"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus two that need quoting.
COLLIDING_COLUMN_NAMES = (
    "row digest word mask bits count size kept rank copies target identity fingerprint shard "
    "held_out document score draw n_words spans ids text_hash weight a.b `quoted`"
).split()


def generate_text(seed: int, n_words: int = 80, alphabet: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n_words)
    )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "web"),
    (2, generate_text(1), "en", "books"),
    (3, None, "en", "web"),
    (4, "", None, "web"),
    (5, " \t\n\x0b\x0c\r ", "de", None),
    (6, "one", "de", ""),
    (7, "ÉCOLE École nbsp   日本語 😀 é \x00 İ <S> </S> <|endoftext|>", "fr", "wé"),
    (8, generate_text(8), "en", "web"),
    (8, generate_text(8), "en", "web"),
    (9, generate_text(9), "en", "web"),
    (9, generate_text(10), "en", "web"),
    (None, generate_text(11), None, None),
    (None, None, None, None),
    (-(2**63), generate_text(12), "en", "books"),
    (2**63 - 1, "x" * 5000, "en", "books"),
    (10, generate_text(13, 40_000), "en", "web"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows with optional lang and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return spark.createDataFrame(padded_rows, SCHEMA).coalesce(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES])


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
