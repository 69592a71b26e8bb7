"""Helpers for building small test corpora. All texts, languages and sources are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "ku", "lai", "po", "ha"],
    "bb": ["sch", "ter", "ung", "ver", "ü", "ber", "ei", "ch"],
    "cc": ["да", "но", "ви", "ра", "ст", "ко"],
    "dd": ["θα", "λο", "γι", "πε", "σι"],
}

# Null, empty, blank, single word, unusual whitespace, non-ASCII uppercase, and non-BMP code points.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "Word",
    "a\u00a0b\u2003c\x1cd\x85e",
    "ÉCOLE İ \u212a K",
    "😀 𝐀𝐁 x\x00y 😀",
]


def prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random words of one to four syllables, with occasional capitalisation and line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word.title() + ".\n" if rng.random() < 0.05 else word + " " for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows: Iterable[str | None | dict]) -> DataFrame:
    """Create a documents DataFrame from texts or partial records. IDs default to the zero-based row index."""
    overrides = [row if isinstance(row, dict) else {"text": row} for row in rows]
    defaults = {"lang": "aa", "source": "web"}
    records = [
        {"doc_id": n, **defaults, "n_chars": len(row["text"] or ""), **row}
        for n, row in enumerate(overrides)
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("in the way")))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
