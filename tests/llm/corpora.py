"""Small synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sé", "bar", "ny", "ol", "üz", "pe", "dra"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "score",
        "label",
        "key",
        "row",
        "size",
        "shard",
        "fingerprint",
        "root",
        "position",
        "count",
    ),
    *(
        "features",
        "item_id",
        "distance",
        "digest",
        "payload",
        "time",
        "offset",
        "trains",
        "a.`b",
    ),
]

# Nonsense words used as placeholders for insults.
INSULTS = ("zorx", "Quaffle!", "grumvex", "grumvexes", "grumvexing")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\twords\n",
    "ÄÖ É İ ẞ stay, A-Z DON'T",
    "no\u00a0break\u2003spaces\x1cor\x85these\0split",
    "🎬 漢字 e\u0301 " * 9,
    "\n\nline\n\nline\n \nline\r\n",
    "x" * 30_000,
]


def split_words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").translate(_TO_LOWER)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random synthetic words, a few sentences per line."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (words[start : start + 9] for start in range(0, n_words, 9))
    return "".join(
        " ".join(s).capitalize() + rng.choice([". ", ". ", ".\n"]) for s in sentences
    )


def generate_abusive_text(
    rng: random.Random, n_words: int, insults: Sequence[str] = INSULTS
) -> str:
    """Generate text with a few insults inserted at random positions."""
    words = generate_text(rng, n_words).split(" ")
    for _ in range(2 + n_words // 60):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Return the texts with random ids, plus edge-case texts, edge-case ids and duplicate rows."""
    texts = [*texts, *EDGE_CASE_TEXTS, generate_text(random.Random(99), 30_000)]
    rows = list(
        zip(random.Random(0).sample(range(-5, 10 * len(texts)), len(texts)), texts)
    )
    return [
        *rows,
        rows[0],
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (2**62, texts[4]),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, optional ``source`` and conflicting columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that operators must pass through unread, as maps so they cannot be compared."""
    return df.select(
        "*",
        *(create_map(lit(name), lit(1)).alias(name) for name in CONFLICTING_COLUMNS),
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``label``."""
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)
