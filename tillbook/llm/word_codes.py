"""Encode texts as sequences of 64-bit word codes.

Frequent words are encoded by frequency rank, a small integer that compresses well in a shuffle. All other words
are encoded by hash. The choice of frequent words therefore affects shuffle size, but not counts or scores.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, pmod, row_number, xxhash64

from tillbook.llm.expressions import ascii_lower, extract_words
from tillbook.llm.hashing import argsort_keys

START, END, FIRST_RANK = 0, 1, 2
# Word codes below this limit are ranks; codes at or above it are hashes.
RANK_LIMIT = 1 << 20
_SPARK_HASH_SEED = 42
_NUM_HASH_BUCKETS = 256


@dataclass(frozen=True)
class WordCodes:
    """Lookup table from the sorted hashes of frequent words to their codes. Uses at most 12 MiB."""

    hashes: np.ndarray
    ranks: np.ndarray

    def encode(self, texts: pa.ChunkedArray, n_start_tokens: int) -> np.ndarray:
        """Encode texts into one flat array: per text, ``n_start_tokens`` START codes, its lowercased words, and END."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        words = tokens.values.filter(is_word).dictionary_encode()
        n_words = np.diff(np.append(0, np.cumsum(is_word))[tokens.offsets])

        run_lengths = np.column_stack(np.broadcast_arrays(n_start_tokens, n_words, 1))
        codes = np.repeat(
            np.tile(np.array([START, FIRST_RANK, END], np.uint64), len(texts)),
            run_lengths.ravel(),
        )
        codes[codes == FIRST_RANK] = self._codes(words.dictionary)[
            words.indices.to_numpy()
        ]
        return codes

    def _codes(self, words: pa.Array) -> np.ndarray:
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, word_bytes, repeat(_SPARK_HASH_SEED)),
            np.uint64,
            len(words),
        )
        codes = np.maximum(hashes, RANK_LIMIT)
        if len(self.hashes):
            order = argsort_keys(hashes)
            positions = np.searchsorted(self.hashes, hashes[order]).clip(
                max=len(self.hashes) - 1
            )
            is_frequent = self.hashes[positions] == hashes[order]
            codes[order[is_frequent]] = self.ranks[positions[is_frequent]]
        return codes


def fit_word_codes(sample: DataFrame) -> WordCodes:
    """Rank the most frequent words in a sample's ``text`` column, applying the same limit to each hash bucket."""
    words = sample.select(explode(extract_words(ascii_lower("text"))).alias("word"))
    counts = words.groupBy(xxhash64("word").alias("hash")).count()
    bucket_rank = row_number().over(
        Window.partitionBy(pmod("hash", _NUM_HASH_BUCKETS)).orderBy(
            desc("count"), "hash"
        )
    )
    frequent = counts.withColumn("place", bucket_rank).filter(
        col("place") <= (RANK_LIMIT - FIRST_RANK) // _NUM_HASH_BUCKETS
    )
    ranked = (
        frequent.drop("place")
        .toArrow()
        .sort_by([("count", "descending"), ("hash", "ascending")])
    )
    hashes = ranked["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return WordCodes(hashes[order], (order + FIRST_RANK).astype(np.uint32))
