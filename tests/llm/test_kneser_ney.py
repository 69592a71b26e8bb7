"""Test the Kneser-Ney n-gram model against a reference implementation, and test its file storage."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_ascii,
    prose,
    split_words,
    with_conflicting_columns,
)
from tests.rows import values
from tillbook.llm import queries, shared_files
from tillbook.llm.hash_arrays import (
    HashArray,
    mmap_arrays,
    write_arrays,
    write_hash_array,
)
from tillbook.llm.hashing import factorize_keys
from tillbook.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    load_model,
    score_documents,
    train_model,
)

START, END, UNKNOWN = " start", " end", " unknown"


def tokens(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), END]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(token for text in texts for token in tokens(text))
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {
            n: self._discounts(Counter(counts.values()))
            for n, counts in self.counts.items()
        }
        self.total = defaultdict(int)
        self.set_aside = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.set_aside[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def _discounts(t: Counter) -> list[float]:
        if all(t[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, *FALLBACK_DISCOUNTS]

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokens(text)
        return list(zip(*(padded[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        total = self.total[ngram[:-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.set_aside[ngram[:-1]] * lower_prob) / total
            if total
            else lower_prob
        )

    def row(self, text: str | None) -> tuple:
        counts = [self.words[token] for token in tokens(text)]
        denominator = self.words.total() + len(self.words) + 1
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        unigram_score = sum(math.log10((count + 1) / denominator) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(counts)),
        )


@pytest.fixture(scope="module")
def texts() -> tuple[list, list]:
    rng = random.Random(7)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "same words again " * 40,
        "x" * 5000,
        *(prose(rng, rng.randint(1, 300)) for _ in range(50)),
    ]
    return train_texts + train_texts[-3:], [
        *train_texts[:12],
        "never seen",
        "</s> <s>",
        prose(rng, 9000),
        prose(rng, 40, "bb"),
    ]


def test_reference_probabilities_sum_to_one(texts):
    reference = ReferenceKneserNey(texts[0], 3)
    assert reference.discounts[1][1:] != list(FALLBACK_DISCOUNTS)
    for context in [
        (START, START),
        ("same", "words"),
        ("ka", "lo"),
        (UNKNOWN, "ka"),
        (UNKNOWN, UNKNOWN),
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, UNKNOWN]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, shard_bytes, fan_out", [(3, 9000, 3), (1, 30_000, 512), (5, 1 << 20, 512)]
)
def test_fully_mapped_and_sharded_scores_match_reference(
    spark, texts, folder, order, shard_bytes, fan_out
):
    train_texts, eval_texts = texts
    train_model(documents(spark, train_texts), folder, order, shard_bytes, fan_out)
    model = load_model(spark, folder)
    reference = ReferenceKneserNey(train_texts, order)
    assert (model.n_tokens, model.n_types) == (
        reference.words.total(),
        len(reference.words),
    )
    docs = with_conflicting_columns(
        documents(spark, eval_texts), "score n_tokens chunk stream"
    )
    for max_mapped_bytes in (1 << 30, 0):
        actual = collect_by_id(
            score_documents(docs, model, max_mapped_bytes, chunk_bytes=2000)
        )
        np.testing.assert_allclose(
            [actual[n][1:] for n in range(len(eval_texts))],
            list(map(reference.row, eval_texts)),
            rtol=1e-9,
        )


def test_scores_are_independent_of_short_code_assignment(
    spark, texts, folder, monkeypatch
):
    train_texts, eval_texts = texts
    monkeypatch.setattr("tillbook.llm.kneser_ney._WORD_SAMPLE_BYTES", 5000)
    model = train_model(documents(spark, train_texts), folder, shard_bytes=20_000)
    reference = ReferenceKneserNey(train_texts, 3)
    assert 0 < len(model.codes.hashes) < model.n_types / 2
    actual = values(
        score_documents(documents(spark, eval_texts), model), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(
        [reference.row(text)[3] for text in eval_texts]
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = queries.language_model_scores(spark, medium_dir).filter("held_out")
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0


def test_handles_empty_model_and_duplicate_or_null_ids(spark, folder):
    model = train_model(documents(spark, []), folder)
    docs = documents(
        spark, [{"doc_id": doc_id, "text": "a b"} for doc_id in (None, 1, 1)]
    )
    assert values(score_documents(docs, model), "doc_id", "n_known", "score") == [
        (None, 0, 0),
        (1, 0, 0),
        (1, 0, 0),
    ]
    assert score_documents(documents(spark, []), model).collect() == []
    with pytest.raises(FileExistsError):
        train_model(docs, folder)


@pytest.mark.parametrize("whole_keys", [False, True])
@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_hash_array_finds_only_stored_keys(tmp_path, count, whole_keys):
    rng = np.random.default_rng(count)
    keys, missing_keys = np.split(
        rng.integers(0, 2**64, count + 3000, np.uint64), [count]
    )
    keys = np.sort(keys)
    counts = rng.integers(1, 40, (2, count))
    write_hash_array(f"{tmp_path}/table", keys, counts, whole_keys)
    table = HashArray(f"file:{tmp_path}/table")
    np.testing.assert_array_equal(table.rows[:, table.find(keys)], counts)
    assert not table.rows[:, table.find(missing_keys)].any()


def test_factorize_distinguishes_keys_differing_only_in_low_bits():
    keys = np.random.default_rng(8).integers(0, 50, 1000, np.uint64)
    unique_indices, codes = factorize_keys(keys)
    np.testing.assert_array_equal(keys[unique_indices], np.unique(keys))
    np.testing.assert_array_equal(keys[unique_indices][codes], keys)


def test_remote_file_is_downloaded_once_and_memory_mapped(spark, tmp_path, monkeypatch):
    # Simulate a remote store by wrapping a local folder in a different filesystem type.
    store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    resolve = shared_files.arrow_path
    store.create_dir("bucket")
    monkeypatch.setattr(
        shared_files,
        "arrow_path",
        lambda uri: (store, uri[6:]) if uri[:6] == "far://" else resolve(uri),
    )
    write_arrays("far://bucket/numbers", {"n": np.arange(3)})
    assert mmap_arrays("far://bucket/numbers")["n"].tolist() == [0, 1, 2]
    (tmp_path / "bucket" / "numbers").write_bytes(b"")
    assert mmap_arrays("far://bucket/numbers")["n"].tolist() == [0, 1, 2]
