"""Test quality signals against a Python reference, and the guarantees of calibrated cutoffs, on synthetic text."""

import math
import random
import re
import unicodedata
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    split_words,
    with_conflicting_columns,
)
from tests.rows import get_physical_plan, values
from tillbook.llm import queries
from tillbook.llm.quality_rules import (
    calibrate_cutoffs,
    compute_tolerated_failures,
    with_quality,
)
from tillbook.llm.quality_signals import with_signals

LABELS_SCHEMA = "doc_id long, quality int"
CUTOFFS_SCHEMA = "stratum string, rule string, cutoff double"


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeats = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeats > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def make_text_with_symbols(rng: random.Random, symbol_rate: float) -> str:
    return " ".join(
        word + "#" * (rng.random() < symbol_rate) for word in prose(rng, 80).split()
    )


def test_counts_and_base_rules_match_reference(spark):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices(["a ", "b ", "A ", "#é ", "\n", "a\r\n", " "], k=n % 90))
        for n in range(400)
    ]
    unique_words = [f"w{n}" for n in range(60)]
    texts += map(
        " ".join,
        [
            unique_words[:49],
            unique_words[:50],
            *(unique_words[:30] + ["x"] * n for n in (30, 31)),
        ],
    )
    texts += [*EDGE_CASE_TEXTS, prose(rng, 100_000), "la " * 100_000]
    docs = with_conflicting_columns(
        documents(spark, texts), "quality _stratum _cutoffs n_words kept"
    )
    scored_df = with_quality(docs, spark.createDataFrame([], CUTOFFS_SCHEMA))
    assert scored_df.columns == docs.columns
    actual = {n: row.quality for n, row in collect_by_id(scored_df).items()}
    assert [(*actual[n][:5], actual[n].base_failed) for n in range(len(texts))] == list(
        map(plain_counts, texts)
    )
    assert all(verdict.kept != verdict.base_failed for verdict in actual.values())


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about nine pairs collide on their 33-bit hashes.
    docs = documents(spark, [" ".join(f"w{n}" for n in range(400_000))])
    assert with_signals(docs, "counts").select(
        "counts.n_words", "counts.n_repeat_words"
    ).first() == (400_000, 0)


def test_counts_capitals_and_non_letters_across_unicode_scripts(spark):
    def reference_counts(text: str | None) -> tuple[int, int]:
        categories = [
            unicodedata.category(character) for character in "".join(split_words(text))
        ]
        return categories.count("Lu"), sum(
            category[0] not in "LM" for category in categories
        )

    texts = [*EDGE_CASE_TEXTS, "Да, 12 Straße! e\u0301 漢字 #A"]
    actual = collect_by_id(
        with_signals(
            with_conflicting_columns(
                documents(spark, texts), "counts_words counts_keys"
            ),
            "counts",
        )
    )
    counts = [actual[n].counts for n in range(len(texts))]
    assert [(count.n_capitals, count.n_non_letters) for count in counts] == list(
        map(reference_counts, texts)
    )
    assert actual[0].counts_words == "in the way"


def test_tolerated_failures_match_exact_binomial_test(spark):
    def critical_value(n: int, risk: Fraction) -> int:
        terms = (
            math.comb(n, k) * risk**k * (1 - risk) ** (n - k)
            for k in range(int(n * risk) + 1)
        )
        return sum(total <= Fraction(1, 1000) for total in accumulate(terms)) - 1

    cases = [
        (n, Fraction(1, denominator))
        for n in (0, 1, 134, 135, 600, 3000)
        for denominator in (2, 20, 160)
    ]
    cases_df = spark.createDataFrame(
        [(n, float(risk)) for n, risk in cases], "n_good long, risk double"
    )
    expected = sorted(
        (n, float(risk), k) for n, risk in cases if (k := critical_value(n, risk)) >= 0
    )
    assert (
        values(
            compute_tolerated_failures(cases_df, 0.001), "n_good", "risk", "tolerated"
        )
        == expected
    )


def test_calibrates_per_stratum_and_skips_strata_with_too_few_labels(spark):
    rng = random.Random(11)
    specs = [
        ("prose", 1, 0, 300),
        ("prose", 0, 0.5, 40),
        (None, 1, 0.5, 300),
        (None, 0, 1, 40),
    ]
    specs += [("rare", 1, 0, 20), ("rare", 0, 1, 20)]
    rows = [
        (lang, label, make_text_with_symbols(rng, rate))
        for lang, label, rate, count in specs
        for _ in range(count)
    ]
    docs = with_conflicting_columns(
        documents(spark, [{"lang": lang, "text": text} for lang, _, text in rows]),
        "stratum is_good",
    )
    labels = spark.createDataFrame(
        [*((n, label) for n, (_, label, _) in enumerate(rows)), (0, None), (None, 1)],
        LABELS_SCHEMA,
    )
    duplicated_df = docs.selectExpr(
        "*", "explode(sequence(1, if(lang = 'rare', 30, 1))) AS copy"
    )
    cutoffs = calibrate_cutoffs(duplicated_df, labels.union(labels))
    actual = values(with_quality(docs, cutoffs), "doc_id", "quality.kept")
    assert actual == [
        (n, bool(label) or lang == "rare") for n, (lang, label, _) in enumerate(rows)
    ]


def test_false_rejection_limit_holds_on_holdout_set_when_classes_overlap(spark):
    rng = random.Random(12)
    texts = [make_text_with_symbols(rng, 0.3) for _ in range(600)] + [
        make_text_with_symbols(rng, 0.4) for _ in range(1800)
    ]
    labels = spark.createDataFrame(
        [(n, int(n < 600)) for n in range(len(texts))], LABELS_SCHEMA
    )
    cutoffs = calibrate_cutoffs(
        documents(spark, texts), labels, max_false_rejection=0.1
    )
    holdout_df = documents(
        spark, [make_text_with_symbols(rng, 0.3) for _ in range(1500)]
    )
    assert (
        0 < with_quality(holdout_df, cutoffs).filter("NOT quality.kept").count() <= 150
    )


def test_ratio_equal_to_cutoff_passes(spark):
    words = [f"w{n:03d}" for n in range(50)]
    texts = [" ".join(words).replace("w", "#", count) for count in (20, 21)]
    scored_df = with_quality(
        documents(spark, texts),
        spark.createDataFrame([("aa", "symbols", 0.1)], CUTOFFS_SCHEMA),
    )
    assert values(scored_df, "doc_id", "quality.failed_rules") == [
        (0, []),
        (1, ["symbols"]),
    ]


def test_verdicts_match_labels_without_python_udfs_or_hash_partitioning(
    spark, large_dir, capsys
):
    verdicts = queries.quality_verdicts(spark, large_dir)
    assert not re.search(
        "Python|Arrow|hashpartitioning", get_physical_plan(verdicts, capsys)
    )
    labelled = verdicts.filter("NOT base_failed").join(
        queries.read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates == pytest.approx({0: 0, 1: 1}, abs=0.01)


def test_empty_documents_and_labels(spark):
    docs = documents(spark, [])
    assert (
        with_quality(
            docs, calibrate_cutoffs(docs, spark.createDataFrame([], LABELS_SCHEMA))
        ).collect()
        == []
    )
