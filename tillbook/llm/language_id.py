"""Language identification by cosine similarity between a text's TF-IDF vector and a few centroids per language.

Features are hashed character n-grams of length one to three. Multiple centroids cover a language's scripts or styles.
A text whose similarity to its nearest centroid is too low for its length is rejected as matching no known language.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    col,
    desc,
    struct,
    when,
)

from tillbook.llm.batches import flatten_with_lengths, use_small_batches
from tillbook.llm.expressions import lottery, empty_if_null
from tillbook.operators.joins import prepare_lookup

UNDETERMINED = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
# Texts are compared with others of similar length: a text's band is the bit length of its letter count.
_NUM_LENGTH_BANDS = 33
_OTHER, _MARK, _LETTER = range(3)
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class Vectorizer:
    """Converts texts to sparse TF-IDF unit vectors. ``kinds`` classifies each code point as letter, mark or other."""

    kinds: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield the feature indices, weights and letter count of each text. Texts must not be null."""
        for data in texts.cast(pa.large_binary()):
            features, counts, n_letters = self._count(
                data.as_py().decode(errors="replace")
            )
            weights = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
            yield features, weights / (np.linalg.norm(weights) or 1), n_letters

    def _count(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Count hashed character n-grams, collapsing each run of non-word characters to a single space."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        kinds = self.kinds.take(code_points)
        n_letters = np.count_nonzero(kinds == _LETTER)
        in_word = kinds != _OTHER
        keep_mask = np.concatenate([[True], in_word[1:] | in_word[:-1]]) & (
            n_letters > 0
        )
        code_points = np.where(in_word, code_points, ord(" "))[keep_mask]
        hashes = [code_points * 0x9E3779B1]
        for length in range(1, _MAX_NGRAM_LENGTH):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                (prefix_hashes ^ prefix_hashes >> 15 ^ code_points[length:])
                * 0x9E3779B1
            )
        features, counts = np.unique(
            np.concatenate(hashes) >> (32 - _FEATURE_BITS), return_counts=True
        )
        return features.astype(np.int32), counts, n_letters


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    ``centroids`` has one 256 KiB column per centroid, and ``owners`` holds each centroid's language index.
    ``usual_cosines`` holds the baseline for each language and length band: the mean cosine of the training texts.
    """

    vectorizer: Vectorizer
    languages: list[str]
    centroids: np.ndarray
    owners: np.ndarray
    usual_cosines: np.ndarray


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on the rows with a non-null ``lang`` and a ``text`` containing a letter; duplicate rows are all counted.

    Document frequencies and baseline cosines use all of those rows. The centroids are fitted on a sample: up to
    ``sample_per_language`` distinct texts for each of the ``max_languages`` most frequent languages, which also
    bounds the model size. If no row qualifies, the model has no languages.
    """
    use_small_batches(docs.sparkSession)
    labelled = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    vectorizer = _fit_vectorizer(labelled)
    sample = _sample_per_language(labelled, sample_per_language, max_languages)
    centroid_table = _fit_centroids(
        sample, vectorizer, centroids_per_language, sample_per_language
    )
    labels = centroid_table["lang"].combine_chunks().dictionary_encode()
    model = LanguageModel(
        vectorizer,
        languages=labels.dictionary.to_pylist(),
        centroids=np.ascontiguousarray(
            flatten_with_lengths(centroid_table["centroid"])[0]
            .reshape(-1, _NUM_FEATURES)
            .T
        ),
        owners=labels.indices.to_numpy(),
        usual_cosines=np.zeros((len(labels.dictionary), _NUM_LENGTH_BANDS)),
    )
    return replace(model, usual_cosines=_compute_baseline_cosines(labelled, model))


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    output_col: str = "language",
    min_fit: float = 0.5,
) -> DataFrame:
    """Add the struct ``output_col`` (nearest ``lang``, cosine ``score``, ``rejected``), using only the full ``text``.

    A text is rejected if its cosine is below ``min_fit`` times the baseline for its language and length. Text with
    no letters, including null or empty text, is rejected as ``und`` with score 0. A model with no languages labels
    every text ``und`` but rejects only those with no letters. Ties go to the language that sorts first. All rows,
    including duplicates, and all columns are preserved, except that an existing ``output_col`` is overwritten.
    """
    use_small_batches(docs.sparkSession)
    nearest = col(output_col)
    rejected = (nearest["band"] == 0) | (nearest["score"] < min_fit * nearest["usual"])
    prediction = struct(
        nearest["lang"].alias("lang"),
        nearest["score"].alias("score"),
        rejected.alias("rejected"),
    )
    return docs.withColumn(output_col, _nearest_centroid(model)).withColumn(
        output_col, prediction
    )


def _nearest_centroid(model: LanguageModel) -> Column:
    def find_nearest(
        features: np.ndarray, weights: np.ndarray, n_letters: int
    ) -> tuple[str, float, int, float]:
        band = int(n_letters).bit_length()
        if not n_letters or not model.languages:
            return UNDETERMINED, 0.0, band, 0.0
        cosines = weights @ model.centroids.take(features, axis=0)
        lang_index = model.owners[cosines.argmax()]
        return (
            model.languages[lang_index],
            min(float(cosines.max()), 1.0),
            band,
            model.usual_cosines[lang_index, band],
        )

    @arrow_udf("lang string, score double, band long, usual double")
    def classify(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {
                "lang": pa.string(),
                "score": pa.float64(),
                "band": pa.int64(),
                "usual": pa.float64(),
            }
        )
        return pa.array(
            [find_nearest(*vector) for vector in model.vectorizer.vectors(texts)],
            result_type,
        )

    return classify(empty_if_null("text"))


@cache
def _character_kinds() -> np.ndarray:
    kind_by_category = {"L": _LETTER, "M": _MARK}
    categories = (
        unicodedata.category(chr(code_point))
        for code_point in range(sys.maxunicode + 1)
    )
    return np.array(
        [kind_by_category.get(category[0], _OTHER) for category in categories], np.uint8
    )


def _fit_vectorizer(labelled: DataFrame) -> Vectorizer:
    tf_vectorizer = Vectorizer(_character_kinds(), np.ones(_NUM_FEATURES, np.float32))

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for features, _, _ in tf_vectorizer.vectors(batch["text"]):
                doc_counts[features] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freq = np.zeros(_NUM_FEATURES)
    doc_freq[total_counts["feature"].to_numpy()] = total_counts["texts"].to_numpy()
    # Every text contains the space feature, so the maximum document frequency equals the number of texts.
    return replace(
        tf_vectorizer,
        idf=(1 + np.log((1 + doc_freq.max()) / (1 + doc_freq))).astype(np.float32),
    )


def _sample_per_language(
    labelled: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample slightly more than ``sample_size`` distinct texts per language, with the sampling key in ``ticket``."""
    keyed = labelled.withColumn("ticket", lottery("text"))
    text_counts = keyed.groupBy("lang").agg(
        approx_count_distinct("ticket").alias("texts")
    )
    top_languages = prepare_lookup(
        text_counts.orderBy(desc("texts"), "lang").limit(max_languages)
    )
    return keyed.join(top_languages, "lang").filter(
        col("ticket") * col("texts") < 1.2 * sample_size
    )


def _fit_centroids(
    sample: DataFrame, vectorizer: Vectorizer, k: int, sample_size: int
) -> pa.Table:
    """Cluster each language's sample within a single task, shuffling the vectors rather than the texts."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features, weights, _ = zip(*vectorizer.vectors(batch["text"]))
            vectors = {"features": pa.array(features), "weights": pa.array(weights)}
            yield pa.record_batch(
                {"lang": batch["lang"], "ticket": batch["ticket"], **vectors}
            )

    def cluster_vectors(vectors: pa.Table) -> pa.Table:
        sampled = vectors.sort_by("ticket")[:sample_size]
        centroids = _sparse_spherical_kmeans(
            *flatten_with_lengths(sampled["features"]),
            flatten_with_lengths(sampled["weights"])[0],
            k,
        )
        indices = np.arange(len(centroids))
        return pa.table(
            {
                "lang": sampled["lang"][: len(centroids)],
                "number": indices,
                "centroid": list(centroids),
            }
        )

    vectors = sample.mapInArrow(
        vectorize,
        "lang string, ticket double, features array<int>, weights array<float>",
    )
    by_language = (
        vectors.filter("size(features) > 0")
        .dropDuplicates(["lang", "ticket"])
        .groupBy("lang")
    )
    centroids = by_language.applyInArrow(
        cluster_vectors, "lang string, number long, centroid array<float>"
    )
    return centroids.toArrow().sort_by([("lang", "ascending"), ("number", "ascending")])


def _sparse_spherical_kmeans(
    features: np.ndarray, lengths: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Fit up to ``k`` centroids to sparse unit vectors given in random order.

    Clusters with under ``1 / (5 * k)`` of the vectors are dropped, so a few mislabelled texts get no centroid.
    """
    offsets = np.cumsum(lengths) - lengths
    clusters = np.arange(len(lengths)) % k
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.bincount(
            np.repeat(clusters, lengths) * _NUM_FEATURES + features,
            weights,
            k * _NUM_FEATURES,
        )
        sums = sums.reshape(k, _NUM_FEATURES)[
            np.bincount(clusters, minlength=k) * 5 * k >= len(lengths)
        ]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        clusters = np.argmax(
            [
                np.add.reduceat(centroid[features] * weights, offsets)
                for centroid in centroids
            ],
            axis=0,
        )
    return centroids


def _compute_baseline_cosines(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Average the cosines of correctly classified texts by language and band, linearly interpolating empty bands."""
    classified = labelled.select(
        col("lang").alias("label"), _nearest_centroid(model).alias("nearest")
    )
    score_if_correct = when(
        col("label") == col("nearest.lang"), col("nearest.score").cast("decimal(9, 8)")
    )
    means = (
        classified.groupBy("nearest.lang", "nearest.band")
        .agg(avg(score_if_correct).alias("mean"))
        .dropna()
        .collect()
    )
    baselines = np.zeros((len(model.languages), _NUM_LENGTH_BANDS))
    for lang_index, language in enumerate(model.languages):
        band_means = sorted(
            (row.band, float(row.mean)) for row in means if row.lang == language
        )
        baselines[lang_index] = np.interp(
            np.arange(_NUM_LENGTH_BANDS), *zip((0, 0.0), *band_means)
        )
    return baselines
