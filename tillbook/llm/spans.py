"""Helpers for planning spans from document sizes alone, then joining in their text.

A plan identifies a text by ``doc_id`` and ``text_hash``, which distinguishes different texts with the same id. A span
covers ``length`` words from the zero-based offset ``start``, or tokens if the plan's ``unit`` is ``Tokens``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.units import WORDS, Unit
from tillbook.operators.joins import prepare_lookup
from tillbook.workspace import materialize

TEXT_KEY = ("doc_id", "text_hash")
# Approximate limit on the number of rows referencing the same text in one task.
MAX_ROWS_PER_KEY = 4096


def text_key(unit: Unit = WORDS) -> list[Column]:
    """Build the ``TEXT_KEY`` columns from ``doc_id`` and the unit's content column."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(unit.content()).alias("text_hash"),
    ]


def document_sizes(docs: DataFrame, *extra_cols: str, unit: Unit = WORDS) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, the word or token count as ``size`` (0 for null), and any ``extra_cols``."""
    return docs.select(
        *text_key(unit), unit.size().cast("long").alias("size"), *extra_cols
    )


def with_span_text(
    spans: DataFrame,
    docs: DataFrame,
    spans_at_once: int = MAX_ROWS_PER_KEY,
    unit: Unit = WORDS,
) -> DataFrame:
    """Add each span's text or tokens as ``unit.column``. Each span must include its document's ``size``.

    Spans are grouped by id and text so that each text is shuffled and split only once. If duplicate rows give a
    text more than ``spans_at_once`` spans, its key is salted to distribute them across tasks.
    """
    texts = docs.select(
        struct(*text_key(unit)).alias("key"), unit.content().alias("text")
    )
    keyed_spans = spans.select(
        struct(*TEXT_KEY).alias("key"), struct("*").alias("span")
    )
    keyed_spans, texts = salt_skewed_keys(
        keyed_spans, texts.dropDuplicates(["key"]), spans_at_once
    )
    joined = (
        keyed_spans.groupBy("key")
        .agg(collect_list("span").alias("spans"))
        .join(texts.hint("merge"), "key")
    )

    all_full_length = forall("spans", lambda span: span["length"] == span["size"])
    full_texts = array_repeat("text", size("spans"))
    chunks = when(all_full_length, full_texts).otherwise(
        unit.cut(col("text"), col("spans"))
    )
    return joined.select(
        inline(
            zip_with(
                "spans", chunks, lambda span, chunk: span.withField(unit.column, chunk)
            )
        )
    )


def salt_skewed_keys(
    references: DataFrame, texts: DataFrame, uses_at_once: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join on ``key`` so that each key has at most about ``uses_at_once`` references.

    ``key`` must be unique in ``texts``. References to a skewed key are spread over several salts, and the text is
    replicated for each. If no key is skewed, ``texts`` is returned unchanged, which preserves its partitioning and
    avoids another shuffle.
    """
    numbered = materialize(
        references.withColumn("serial", monotonically_increasing_id())
    )
    salt_counts = numbered.groupBy("key").agg(
        ceil(count("*") / uses_at_once).alias("salts")
    )
    skewed_keys = prepare_lookup(salt_counts.filter("salts > 1"))
    if skewed_keys.isEmpty():
        return numbered.drop("serial"), texts

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(skewed_keys, "key", "left")
            .fillna({"salts": 1})
            .withColumn("salt", salt)
        )
        return salted.withColumn("key", struct("key", "salt")).drop(
            "serial", "salts", "salt"
        )

    all_salts = explode(sequence(lit(0), col("salts") - 1))
    return add_salt(numbered, pmod(xxhash64("serial"), "salts")), add_salt(
        texts, all_salts
    )
