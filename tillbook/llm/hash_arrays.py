"""Count vectors keyed by sorted 64-bit hashes, stored in memory-mapped files and searched in place.

Sorted hashes share prefixes, so each prefix is stored once, in a directory of small buckets, and each entry holds
only its suffix. There are few distinct count vectors, so they are dictionary-encoded: the most frequent get a
one-byte code, and entries with any other vector go to an overflow list.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from tillbook.llm.hashing import factorize_keys, hash_sequences
from tillbook.llm.shared_files import mmap_file, new_file

# A directory bucket holds 8 to 32 entries on average.
_RUN_BITS = 4
_OVERFLOW_MARKER = 255


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named one-dimensional arrays to an uncompressed Arrow file."""
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with new_file(path) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


def mmap_arrays(path: str) -> dict[str, np.ndarray]:
    """Return memory-mapped views of the arrays written by ``write_arrays``; pages are read only on access."""
    with mmap_file(path) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def write_hash_array(
    path: str, keys: np.ndarray, counts: np.ndarray, whole_keys: bool
) -> None:
    """Write one column of ``counts`` for each of the sorted, distinct ``keys``.

    Unless ``whole_keys`` is set, each entry keeps a 32-bit fingerprint, with a false positive rate of about one in
    200 million.
    """
    base, span = (int(keys[0]), int(keys[-1] - keys[0])) if len(keys) else (0, 0)
    bucket_shift = max(
        span.bit_length() - max(len(keys).bit_length() - _RUN_BITS, 1), 0
    )
    layout = np.array(
        [
            base,
            bucket_shift,
            0 if whole_keys else max(bucket_shift - 32, 0),
            len(counts),
        ],
        np.uint64,
    )
    buckets, suffixes = _split_keys(keys, layout)
    unique_indices, codes = factorize_keys(hash_sequences(counts))
    frequencies = np.bincount(codes)
    frequency_order = np.argsort(-frequencies, kind="stable")
    codes = np.argsort(frequency_order)[codes] + 1
    overflow_indices = np.flatnonzero(codes >= _OVERFLOW_MARKER)
    arrays = {
        "layout": layout,
        # A trailing empty bucket handles lookups of out-of-range keys.
        "directory": np.searchsorted(
            buckets, np.arange((span >> bucket_shift) + 3, dtype=np.uint64)
        ).astype(np.int32),
        "tails": suffixes.astype(np.uint64 if whole_keys else np.uint32),
        "row_numbers": np.minimum(codes, _OVERFLOW_MARKER).astype(np.uint8),
        "places_apart": overflow_indices,
        "numbers_apart": codes[overflow_indices].astype(np.int32),
        "rows": np.pad(
            counts[:, unique_indices[frequency_order]], ((0, 0), (1, 0))
        ).ravel(),
        "entries": np.append(0, frequencies[frequency_order]),
    }
    write_arrays(path, arrays)


class HashArray:
    """Memory-mapped reader for a hash array file.

    ``rows`` has one column per distinct count vector, the first all zeros. ``entries`` counts the keys for each.
    """

    def __init__(self, path: str):
        arrays = mmap_arrays(path)
        self._layout = arrays["layout"]
        self._directory = arrays["directory"]
        self._tails = arrays["tails"]
        self._row_numbers = arrays["row_numbers"]
        self._places_apart = arrays["places_apart"]
        self._numbers_apart = arrays["numbers_apart"]
        self.rows = arrays["rows"].reshape(int(self._layout[3]), -1)
        self.entries = arrays["entries"]
        self.size_in_bytes = sum(array.nbytes for array in arrays.values())

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's column index in ``rows``, or 0 if it is absent, using a vectorized binary search."""
        if not len(self._tails):
            return np.zeros(len(keys), np.int64)
        buckets, suffixes = _split_keys(keys, self._layout)
        buckets = np.minimum(buckets, len(self._directory) - 2).view(np.int64)
        suffixes = suffixes.astype(self._tails.dtype)
        pos = self._directory[buckets].astype(np.int64)
        last = self._directory[buckets + 1].astype(np.int64) - 1
        is_nonempty = pos <= last
        for step in reversed(range(int((last - pos).max(initial=0)).bit_length())):
            probe = np.minimum(pos + (1 << step), last)
            pos = np.where(self._tails[probe] <= suffixes, probe, pos)
        pos = np.minimum(pos, last)
        codes = np.where(
            is_nonempty & (self._tails[pos] == suffixes), self._row_numbers[pos], 0
        ).astype(np.int64)
        is_overflow = codes == _OVERFLOW_MARKER
        codes[is_overflow] = self._numbers_apart[
            np.searchsorted(self._places_apart, pos[is_overflow])
        ]
        return codes


def _split_keys(keys: np.ndarray, layout: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    base, bucket_shift, dropped_bits, _ = layout
    offsets = keys - base
    return (
        offsets >> bucket_shift,
        (offsets & ((1 << int(bucket_shift)) - 1)) >> dropped_bits,
    )
