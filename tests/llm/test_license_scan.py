"""Test the license scan against a naive phrase search. The text surrounding the notices is synthetic."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_ascii,
    with_conflicting_columns,
)
from tests.rows import get_physical_plan, values
from tillbook.llm import queries
from tillbook.llm.license_scan import LICENSE_WORD_PATTERN, with_licenses
from tillbook.llm.license_templates import NOTICES, TEMPLATES, Template

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MIT_NOTICE = next(
    re.sub("[{}]", "", notice.text) for notice in NOTICES if notice.name == "mit-notice"
)


def plain_search(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    hits = [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        len(words),
        len(hits),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def matches(spark, texts: list[str], **options) -> list[list]:
    rows_by_id = collect_by_id(with_licenses(documents(spark, texts), **options))
    return [rows_by_id[n].licenses.matches for n in range(len(texts))]


def test_finds_all_occurrences_of_license_family_names(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        "GNU General Public",
        "gnu",
        "License",
        "licenses",
        "CC",
        "by",
        "nc",
        "MIT",
        "Apache",
        "é",
        "MİT",
        "2",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(" -\n_ \u00a0") for _ in range(n % 40)
        )
        for n in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, "cc by " * 20_000, "word " * 200_000 + "MIT License"]
    docs = with_conflicting_columns(
        documents(spark, texts), "licenses matches base n_words"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(queries.license_labels(spark, str(tmp_path)))
    assert [actual[n][1:6] for n in range(len(texts))] == list(map(plain_search, texts))
    for row in actual.values():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == bool(row.labels)


def test_word_pattern_splits_only_on_non_alphanumeric_ascii_and_uses_no_ranges(spark):
    characters = map(chr, [*range(0x102), 0x2028, 0x212A, 0xFFFF, 0x1F600, 0x10FFFF])
    texts = [None, "", *(f"MIT{separator}License" for separator in characters)]
    actual = collect_by_id(with_licenses(documents(spark, texts)))
    counts = [
        (actual[n].licenses.n_words, len(actual[n].licenses.matches))
        for n in range(len(texts))
    ]
    assert counts == [plain_search(text)[:2] for text in texts]
    assert "-" not in LICENSE_WORD_PATTERN


def test_each_template_matches_its_own_text(spark):
    actual = matches(
        spark,
        ["Some words. " + re.sub("[{}]", "", template.text) for template in TEMPLATES],
    )
    for template, doc_matches in zip(TEMPLATES, actual):
        template_matches = [
            (match.label, match.score)
            for match in doc_matches
            if match.template == template.name
        ]
        assert template_matches == [(template.label, 1)]


def test_edited_notice_matches_once_and_requires_key_phrases(spark):
    edited_notice = MIT_NOTICE.replace("any person", "any living human being").replace(
        "is hereby", "is"
    )
    phrases_only = "free of charge" + " x" * 21 + " without restriction"
    texts = [
        edited_notice,
        MIT_NOTICE.replace("free of charge", "for a fee"),
        phrases_only,
    ]
    (match,), missing_phrase_matches, phrases_only_matches = matches(spark, texts)
    assert (match.label, match.start) == ("mit", 3) and 0.8 < match.score < 1
    assert missing_phrase_matches == phrases_only_matches == []


def test_custom_templates(spark):
    custom_templates = [
        Template("one", "house", "{{Hausrecht}}"),
        Template("two", "club", "for {{MEMBERS only}}"),
    ]
    (actual,) = matches(
        spark, ["hausrecht: for members, only"], templates=custom_templates
    )
    assert [(match.start, match.label) for match in actual] == [
        (0, "house"),
        (2, "club"),
    ]
    with pytest.raises(ValueError, match="no key phrase"):
        with_licenses(
            documents(spark, []), templates=[Template("bare", "x", "no braces")]
        )


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    duplicates_df = documents(spark, [{"doc_id": None, "text": "CC BY"}] * 2)
    assert (
        values(with_licenses(duplicates_df), "doc_id", "licenses.n_words")
        == [(None, 2)] * 2
    )
    assert with_licenses(documents(spark, [])).collect() == []


def test_scan_is_single_pass_without_shuffle_or_python_udfs(spark, small_dir, capsys):
    plan = get_physical_plan(
        queries.license_labels(spark, small_dir).filter("n_base > 0 AND n_words > 9"),
        capsys,
    )
    assert (
        plan.count("regexp_extract_all"),
        re.findall("Exchange|Python|Arrow|from_json", plan),
    ) == (1, [])
